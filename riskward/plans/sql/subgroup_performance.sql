-- with: labelled_scores, band_ages
-- Test errors by model, age band and sex.
SELECT model, age_band AS age, sex, count(*) AS n, sum(label)::BIGINT AS deaths,
       count(*) FILTER (label > prediction) AS missed_deaths, count(*) FILTER (label < prediction) AS false_alarms,
       avg((label = prediction)::INTEGER) AS accuracy, avg(prediction) FILTER (label = 1) AS recall,
       avg(prob) AS mean_prob
FROM labelled_scores LEFT JOIN case_reports USING (case_id) LEFT JOIN band_ages USING (case_id)
WHERE split = 'test'
GROUP BY model, age_band, sex
