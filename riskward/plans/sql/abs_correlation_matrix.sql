-- with: sparse_column_screen
-- The correlation of every two kept numeric features.
WITH kept AS (
    SELECT case_id, feature, number
    FROM cohort_numbers JOIN sparse_column_screen ON feature = column_name
    WHERE kept AND feature NOT IN ('latitude', 'longitude')
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.number + b.number) AS n_pairs,
       nullif(round(abs(corr(a.number, b.number)), 9), 'NaN'::DOUBLE) AS abs_corr
FROM kept AS a JOIN kept AS b USING (case_id)
GROUP BY ALL
