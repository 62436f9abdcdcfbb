-- with: labelled_scores
-- Actual by predicted class, with totals.
SELECT model, split, actual, predicted,
       count(*) FILTER (actual IN (label::VARCHAR, 'All') AND predicted IN (prediction::VARCHAR, 'All')) AS n
FROM (
    SELECT *, unnest(['0', '1', 'All']) AS predicted
    FROM (SELECT *, unnest(['0', '1', 'All']) AS actual FROM labelled_scores)
)
GROUP BY ALL
