-- with: labelled_scores
-- Every labelled score's mean rank and risk bin.
SELECT *,
       rank() OVER (PARTITION BY model, split ORDER BY prob)
           + (count(*) OVER (PARTITION BY model, split, prob) - 1) / 2 AS midrank,
       (ntile(5) OVER (PARTITION BY model, split ORDER BY prob, score_id) - 1)::INTEGER AS bin
FROM labelled_scores
