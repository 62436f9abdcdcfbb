-- with: threshold_counts
-- The origin and the thresholds at which the ROC curve's step changes.
WITH points AS (
    SELECT model, split, step, prob, tp, fp, positives, negatives FROM threshold_counts
    WHERE step IN (1, steps) OR NOT same_as_next
    UNION ALL
    SELECT model, split, 0, NULL, 0, 0, positives, negatives FROM threshold_counts WHERE step = 1
)
SELECT model, split, row_number() OVER (PARTITION BY model, split ORDER BY step) - 1 AS point,
       prob AS threshold, tp, fp, tp / positives AS tpr, fp / negatives AS fpr
FROM points
