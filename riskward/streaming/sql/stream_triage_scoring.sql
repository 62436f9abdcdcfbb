-- with: formula_scores
-- The holdout cases' risks, and how many quintiles of the training risks lie below each.
WITH training AS (
    SELECT list(round(prob, 9) ORDER BY prob) AS risks FROM formula_scores WHERE split = 'train'
), edges AS (
    SELECT risks[(len(risks) * fifths + 4) // 5] AS edge
    FROM (SELECT risks, unnest([1, 2, 3, 4]) AS fifths FROM training)
)
SELECT case_id, prediction, prob, (SELECT count(*) FROM edges WHERE edge < round(prob, 9))::INTEGER AS bin
FROM formula_scores
WHERE split = 'test'
