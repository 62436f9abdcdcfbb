-- with: labelled_scores
-- Precision, recall and F1 of each class, and their averages.
WITH counts AS (
    SELECT model, split, outcome, count(*) FILTER (label = outcome AND prediction = outcome) AS hits,
           count(*) FILTER (prediction = outcome) AS calls, count(*) FILTER (label = outcome) AS support
    FROM (SELECT *, unnest([0, 1]) AS outcome FROM labelled_scores)
    GROUP BY ALL
), classes AS (
    SELECT *, coalesce(hits / nullif(calls, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM counts
    WHERE calls + support > 0
)
SELECT model, split, outcome::VARCHAR AS entry, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT model, split, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model, split
UNION ALL
SELECT model, split, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model, split
UNION ALL
SELECT model, split, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model, split
