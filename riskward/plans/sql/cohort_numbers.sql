-- with: derive_case_features
-- One row for each cohort case and numeric column, gaps included.
SELECT * FROM (
    SELECT case_id, d.deceased_binary AS died, d.* EXCLUDE (case_id), latitude, longitude
    FROM (SELECT case_id, COLUMNS(* EXCLUDE case_id)::DOUBLE FROM derive_case_features) AS d
    JOIN clean_case_cohort USING (case_id)
) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (case_id, died))))
