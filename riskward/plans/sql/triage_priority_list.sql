-- with: score_with_stored_model
-- Each region's twenty highest risks.
SELECT admin1, (row_number() OVER (PARTITION BY admin1 ORDER BY round(prob, 9) DESC, case_id))::INTEGER AS priority,
       case_id, age, prob, count(*) OVER (PARTITION BY admin1) AS region_cases
FROM holdout_cases JOIN score_with_stored_model USING (case_id)
QUALIFY priority <= 20
