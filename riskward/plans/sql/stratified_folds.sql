-- Each class dealt into folds in order of case_id.
SELECT case_id, deceased_binary, (turn % 7)::INTEGER AS fold_7, (turn % 5)::INTEGER AS fold_5,
       (turn % 3)::INTEGER AS fold_3
FROM (SELECT *, row_number() OVER (PARTITION BY deceased_binary ORDER BY case_id) - 1 AS turn FROM training_cases)
