-- with: threshold_counts
-- Precision and recall at every threshold, and the end point.
SELECT model, split, step AS point, prob AS threshold, tp / (tp + fp) AS "precision", tp / positives AS recall
FROM threshold_counts
UNION ALL
SELECT model, split, 0, NULL, 1, 0 FROM threshold_counts WHERE step = 1
