-- with: threshold_counts, score_midranks
-- Average precision as a step sum, and ROC area from the rank sum of the deaths.
WITH steps AS (
    SELECT model, split, sum(tp / (tp + fp) * pos / positives) AS average_precision FROM threshold_counts GROUP BY ALL
), ranks AS (
    SELECT model, split, count(*) AS n, sum(label)::BIGINT AS positives, sum(label * midrank) AS rank_sum
    FROM score_midranks
    GROUP BY ALL
)
SELECT model, split, n, positives, steps.average_precision,
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS roc_area
FROM steps JOIN ranks USING (model, split)
