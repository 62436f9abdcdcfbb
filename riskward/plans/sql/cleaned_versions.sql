-- with: age_bands, parsed_dates, latest_revisions
-- The original reports and the latest revisions that belong to the cohort, cleaned.
SELECT revision_id IS NOT NULL AS revised,
       country,
       case_id,
       (outcome IN ('dead', 'Dead', 'death', 'Death', 'Deceased', 'died', 'Died'))::INTEGER AS deceased_binary,
       age_band AS age,
       sex,
       CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
       CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
       (SELECT parsed FROM parsed_dates WHERE spelling = r.date_onset_symptoms) AS date_onset_symptoms,
       (SELECT parsed FROM parsed_dates WHERE spelling = r.date_admission_hospital) AS date_admission_hospital,
       (SELECT parsed FROM parsed_dates WHERE spelling = r.date_confirmation) AS date_confirmation,
       symptoms,
       (SELECT parsed FROM parsed_dates WHERE spelling = r.travel_history_dates) AS travel_history_dates,
       travel_history_location, chronic_disease_binary, chronic_disease,
       (SELECT parsed FROM parsed_dates WHERE spelling = r.date_death_or_discharge) AS date_death_or_discharge,
       travel_history_binary, admin1, lives_in_hotspot, exposure, care_setting, smoker, occupation, test_type,
       housing, report_channel, sequence_available
FROM (SELECT * FROM case_reports UNION ALL BY NAME SELECT * FROM latest_revisions) AS r
JOIN age_bands USING (age)
WHERE outcome <> 'https://example.org/junk' AND sex IS NOT NULL AND r.date_confirmation IS NOT NULL
