-- with: cohort_numbers
-- The label and the twelve best correlated features of each country.
WITH candidates AS (
    SELECT country, feature, nullif(round(abs(corr(number, died)), 9), 'NaN'::DOUBLE) AS abs_corr,
           count(number) AS present
    FROM cohort_numbers JOIN case_reports USING (case_id)
    WHERE country IS NOT NULL AND feature NOT IN ('latitude', 'longitude')
    GROUP BY country, feature
    HAVING present >= 200 OR feature = 'deceased_binary'
)
SELECT country, (row_number() OVER best_first - 1)::INTEGER AS "position", feature, abs_corr, present
FROM candidates
WINDOW best_first AS (PARTITION BY country ORDER BY feature <> 'deceased_binary', abs_corr DESC NULLS LAST, feature)
QUALIFY "position" < 13
