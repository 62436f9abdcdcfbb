-- with: recode_outcomes, band_ages, parsed_dates
-- The spellings that no rule resolves.
WITH dates AS (
    UNPIVOT (SELECT case_id, COLUMNS('^date_|_dates$') FROM case_reports)
    ON COLUMNS(* EXCLUDE case_id) INTO NAME column_name VALUE spelling
), unmapped AS (
    SELECT case_id, column_name, spelling FROM dates ANTI JOIN parsed_dates USING (spelling)
    UNION ALL
    SELECT case_id, 'outcome', outcome FROM case_reports LEFT JOIN recode_outcomes USING (case_id)
    WHERE coalesce(outcome_group, outcome)
        NOT IN ('Deceased', 'Discharged', 'Receiving Treatment', 'Recovered', 'Stable')
    UNION ALL
    SELECT case_id, 'age', age_band FROM band_ages
    WHERE age_band NOT IN ('0-9', '10-19', '20-29', '30-39', '40-49', '50-59', '60-69', '70-79', '80-89', '90+')
)
SELECT column_name, spelling AS "value", count(*) AS reports, min(case_id) AS first_case_id FROM unmapped GROUP BY ALL
