-- Each category's place among the sorted values of its column.
SELECT case_id,
       CASE WHEN sex IS NOT NULL THEN
           dense_rank() OVER (ORDER BY sex NULLS LAST) - 1 END AS sex_code,
       CASE WHEN symptoms IS NOT NULL THEN
           dense_rank() OVER (ORDER BY symptoms NULLS LAST) - 1 END AS symptoms_code,
       CASE WHEN chronic_disease IS NOT NULL THEN
           dense_rank() OVER (ORDER BY chronic_disease NULLS LAST) - 1 END AS chronic_disease_code,
       CASE WHEN travel_history_location IS NOT NULL THEN
           dense_rank() OVER (ORDER BY travel_history_location NULLS LAST) - 1 END AS travel_history_location_code,
       CASE WHEN admin1 IS NOT NULL THEN
           dense_rank() OVER (ORDER BY admin1 NULLS LAST) - 1 END AS admin1_code,
       CASE WHEN exposure IS NOT NULL THEN
           dense_rank() OVER (ORDER BY exposure NULLS LAST) - 1 END AS exposure_code,
       CASE WHEN sequence_available IS NOT NULL THEN
           dense_rank() OVER (ORDER BY sequence_available NULLS LAST) - 1 END AS sequence_available_code
FROM case_reports
