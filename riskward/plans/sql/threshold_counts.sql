-- with: labelled_scores
-- Class counts at, and at or above, every distinct probability.
SELECT *, row_number() OVER falling AS step, count(*) OVER whole AS steps,
       (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
       nullif(sum(pos) OVER whole, 0) AS positives, nullif(sum(neg) OVER whole, 0) AS negatives,
       pos = lead(pos) OVER falling AND neg = lead(neg) OVER falling AS same_as_next
FROM (
    SELECT model, split, prob, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
    FROM labelled_scores
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY model, split), falling AS (PARTITION BY model, split ORDER BY prob DESC)
