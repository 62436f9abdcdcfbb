-- with: registry_numbers
-- Every number in training deviations from the training mean.
SELECT * FROM (
    SELECT split, case_id, feature, (number - mean) / coalesce(nullif(deviation, 0), 1) AS scaled FROM registry_numbers
) PIVOT (first(scaled) FOR feature IN (
    'chronic_disease_binary', 'symptoms_binary', 'symptom_disease_binary', 'travel_history_binary',
    'date_confirmation_year', 'date_confirmation_month', 'difference_confirmation_onset',
    'difference_admission_confirmation', 'latitude', 'longitude'
))
