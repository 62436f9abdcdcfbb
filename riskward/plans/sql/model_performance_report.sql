-- with: labelled_scores
-- Errors of every model and split, with an interval and the gap between the splits.
WITH errors AS (
    SELECT model, split, count(*) AS n,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           avg((label = prediction)::INTEGER) AS accuracy,
           list_avg([avg(prediction) FILTER (label = 1), avg(1 - prediction) FILTER (label = 0)]) AS balanced_accuracy,
           avg((prediction - label) ^ 2) AS mse,
           1.959963984540054 * stddev_samp((prediction - label) ^ 2) / sqrt(count(*)) AS margin
    FROM labelled_scores
    GROUP BY model, split
)
SELECT * EXCLUDE (margin),
       CASE WHEN mse >= margin THEN sqrt(mse - margin) END AS rmse_low,
       sqrt(mse + margin) AS rmse_high,
       max(accuracy) FILTER (split = 'train') OVER (PARTITION BY model)
           - max(accuracy) FILTER (split = 'test') OVER (PARTITION BY model) AS overfit_gap
FROM errors
