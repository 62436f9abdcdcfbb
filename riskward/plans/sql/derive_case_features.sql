-- with: clean_case_cohort
-- Calendar fields, day gaps and reconciled flags.
SELECT case_id, deceased_binary,
       year(date_onset_symptoms)::INTEGER AS date_onset_symptoms_year,
       month(date_onset_symptoms)::INTEGER AS date_onset_symptoms_month,
       day(date_onset_symptoms)::INTEGER AS date_onset_symptoms_day,
       (isodow(date_onset_symptoms) - 1)::INTEGER AS date_onset_symptoms_dayofweek,
       year(date_admission_hospital)::INTEGER AS date_admission_hospital_year,
       month(date_admission_hospital)::INTEGER AS date_admission_hospital_month,
       day(date_admission_hospital)::INTEGER AS date_admission_hospital_day,
       (isodow(date_admission_hospital) - 1)::INTEGER AS date_admission_hospital_dayofweek,
       year(date_confirmation)::INTEGER AS date_confirmation_year,
       month(date_confirmation)::INTEGER AS date_confirmation_month,
       day(date_confirmation)::INTEGER AS date_confirmation_day,
       (isodow(date_confirmation) - 1)::INTEGER AS date_confirmation_dayofweek,
       year(travel_history_dates)::INTEGER AS travel_history_dates_year,
       month(travel_history_dates)::INTEGER AS travel_history_dates_month,
       day(travel_history_dates)::INTEGER AS travel_history_dates_day,
       (isodow(travel_history_dates) - 1)::INTEGER AS travel_history_dates_dayofweek,
       year(date_death_or_discharge)::INTEGER AS date_death_or_discharge_year,
       month(date_death_or_discharge)::INTEGER AS date_death_or_discharge_month,
       day(date_death_or_discharge)::INTEGER AS date_death_or_discharge_day,
       (isodow(date_death_or_discharge) - 1)::INTEGER AS date_death_or_discharge_dayofweek,
       (date_admission_hospital - date_onset_symptoms)::INTEGER AS difference_admission_onset,
       (date_confirmation - date_onset_symptoms)::INTEGER AS difference_confirmation_onset,
       (date_onset_symptoms - travel_history_dates)::INTEGER AS difference_onset_travel,
       (date_death_or_discharge - date_onset_symptoms)::INTEGER AS difference_deathordischarge_onset,
       (date_admission_hospital - date_confirmation)::INTEGER AS difference_admission_confirmation,
       (date_admission_hospital - travel_history_dates)::INTEGER AS difference_admission_travel,
       (date_death_or_discharge - date_admission_hospital)::INTEGER AS difference_deathordischarge_admission,
       (date_death_or_discharge - date_confirmation)::INTEGER AS difference_deathordischarge_confirmation,
       (date_confirmation - travel_history_dates)::INTEGER AS difference_confirmation_travel,
       has_symptoms::INTEGER AS symptoms_binary,
       has_disease::INTEGER AS chronic_disease_binary,
       (has_symptoms OR has_disease)::INTEGER AS symptom_disease_binary,
       has_travelled::INTEGER AS travel_history_binary
FROM (
    SELECT *,
           date_onset_symptoms IS NOT NULL OR symptoms IS NOT NULL AS has_symptoms,
           coalesce(chronic_disease_binary, false) OR chronic_disease IS NOT NULL AS has_disease,
           coalesce(travel_history_binary, false) OR travel_history_dates IS NOT NULL
               OR travel_history_location IS NOT NULL AS has_travelled
    FROM clean_case_cohort
)
