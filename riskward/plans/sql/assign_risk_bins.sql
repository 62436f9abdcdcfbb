-- Five equally large bins for every model and split.
SELECT score_id, model, split, case_id,
       (ntile(5) OVER (PARTITION BY model, split ORDER BY prob, score_id) - 1)::INTEGER AS bin
FROM model_scores
