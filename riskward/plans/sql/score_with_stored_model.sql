-- with: formula_scores
-- The holdout cases under the stored formula.
SELECT case_id, deceased_binary AS label, prediction, prob
FROM holdout_cases JOIN formula_scores USING (case_id)
WHERE split = 'test'
