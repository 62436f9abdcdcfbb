-- Each model's daily errors.
SELECT model, split, scored_at::DATE AS "day",
       count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       count(*) - count(label) AS pending, avg((label = prediction)::INTEGER) AS accuracy,
       avg(prediction) FILTER (label = 1) AS recall
FROM model_scores
GROUP BY ALL
