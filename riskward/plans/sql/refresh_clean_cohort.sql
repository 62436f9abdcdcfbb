-- with: cleaned_versions
-- The revised cases whose cohort row differs from the original one.
WITH versions AS (
    SELECT * EXCLUDE (country) FROM cleaned_versions SEMI JOIN latest_revisions USING (case_id)
), earlier AS (
    SELECT * EXCLUDE (revised) FROM versions WHERE NOT revised
), later AS (
    SELECT * EXCLUDE (revised) FROM versions WHERE revised
)
SELECT case_id,
       CASE WHEN gone.case_id IS NULL THEN 'insert' WHEN come.case_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       gone.deceased_binary AS old_label, come.deceased_binary AS new_label, gone.age AS old_age, come.age AS new_age
FROM (FROM earlier EXCEPT FROM later) AS gone FULL JOIN (FROM later EXCEPT FROM earlier) AS come USING (case_id)
