-- with: cleaned_versions
-- The cleaned cohort of the original reports.
SELECT * EXCLUDE (revised, country) FROM cleaned_versions WHERE NOT revised
