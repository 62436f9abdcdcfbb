-- with: cohort_numbers, cohort_categories
-- Which columns have enough values.
WITH counts AS (
    SELECT feature AS column_name, 'numeric' AS kind, count(number) AS present FROM cohort_numbers GROUP BY feature
    UNION ALL
    SELECT feature, 'categorical', count(category) FROM cohort_categories GROUP BY feature
    UNION ALL
    SELECT feature, 'date', count(parsed)
    FROM clean_case_cohort UNPIVOT INCLUDE NULLS (parsed FOR feature IN (COLUMNS('^date_|_dates$')))
    GROUP BY feature
)
SELECT *,
       present >= CASE kind WHEN 'numeric' THEN 200 ELSE 5000 END
           OR column_name IN ('deceased_binary', 'age', 'sex', 'latitude', 'longitude') AS kept
FROM counts
