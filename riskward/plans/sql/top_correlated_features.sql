-- with: label_correlations
-- The label and the twelve best correlated features.
SELECT (row_number() OVER (ORDER BY feature <> 'deceased_binary', abs_corr DESC NULLS LAST, feature) - 1)::INTEGER
           AS "position",
       feature, abs_corr, present
FROM label_correlations
WHERE (present >= 200 OR feature = 'deceased_binary') AND feature NOT IN ('latitude', 'longitude')
QUALIFY "position" < 13
