-- with: clean_case_cohort
-- One row for each cohort case and text column, gaps included.
SELECT deceased_binary AS died, feature, category
FROM clean_case_cohort UNPIVOT INCLUDE NULLS (category FOR feature IN (
    age, sex, symptoms, travel_history_location, chronic_disease, admin1, lives_in_hotspot, exposure, care_setting,
    smoker, occupation, test_type, housing, report_channel, sequence_available
))
