-- with: labelled_scores
-- Who is right on the cases that two models both scored.
WITH latest AS (
    SELECT *, prediction = label AS hit FROM labelled_scores
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model, split, case_id)
)
SELECT split, a.model AS model_a, b.model AS model_b, count(*) AS n,
       count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit > b.hit) AS only_a_right,
       count(*) FILTER (a.hit < b.hit) AS only_b_right, count(*) FILTER (NOT (a.hit OR b.hit)) AS both_wrong,
       avg(abs(a.prob - b.prob)) AS mean_prob_gap
FROM latest AS a JOIN latest AS b USING (split, case_id)
WHERE a.model < b.model
GROUP BY ALL
