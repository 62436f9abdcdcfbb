-- The date that every well-formed spelling stands for, in reports and revisions.
WITH spellings AS (
    SELECT DISTINCT unnest([date_onset_symptoms, date_admission_hospital, date_confirmation, travel_history_dates,
                            date_death_or_discharge]) AS spelling
    FROM (SELECT * FROM case_reports UNION ALL BY NAME SELECT * FROM case_revisions)
)
SELECT spelling, try_strptime(spelling, '%d.%m.%Y')::DATE AS parsed
FROM spellings
WHERE regexp_full_match(spelling, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') AND year(parsed) BETWEEN 1678 AND 2261
