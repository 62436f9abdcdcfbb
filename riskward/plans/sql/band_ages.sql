-- with: age_bands
-- The age band of every case.
SELECT case_id, age_band FROM case_reports LEFT JOIN age_bands USING (age)
