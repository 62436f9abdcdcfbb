-- The training and holdout cases together.
SELECT 'train' AS split, * FROM training_cases UNION ALL SELECT 'test', * FROM holdout_cases
