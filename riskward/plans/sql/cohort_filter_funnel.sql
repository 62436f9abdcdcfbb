-- Each country's reports under the first rule that excludes them.
SELECT country,
       count(*) AS reports,
       count(*) FILTER (fate = 1) AS no_outcome,
       count(*) FILTER (fate = 2) AS stray_outcome,
       count(*) FILTER (fate = 3) AS no_sex,
       count(*) FILTER (fate = 4) AS no_age,
       count(*) FILTER (fate = 5) AS no_confirmation,
       count(*) FILTER (fate IS NULL) AS cohort
FROM (
    SELECT country,
           CASE WHEN outcome IS NULL THEN 1
                WHEN outcome = 'https://example.org/junk' THEN 2
                WHEN sex IS NULL THEN 3
                WHEN age IS NULL THEN 4
                WHEN date_confirmation IS NULL THEN 5 END AS fate
    FROM case_reports
)
GROUP BY country
