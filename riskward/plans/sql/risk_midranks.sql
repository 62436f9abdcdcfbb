-- The mean of the row numbers that equal probabilities take.
SELECT score_id, model, split, case_id, floor(avg(number) OVER tie)::BIGINT AS risk_rank,
       avg(number) OVER tie / count(*) OVER (PARTITION BY model, split) AS rank_pct
FROM (SELECT *, row_number() OVER (PARTITION BY model, split ORDER BY prob) AS number FROM model_scores)
WINDOW tie AS (PARTITION BY model, split, prob)
