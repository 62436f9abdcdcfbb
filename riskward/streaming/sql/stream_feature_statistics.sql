-- with: registry_numbers
-- The statistics of the training cases' numeric features.
SELECT feature, count(number) AS present, count(*) - count(number) AS missing, round(avg(number), 9) AS mean,
       stddev_pop(number) AS std, nullif(round(abs(corr(number, deceased_binary)), 9), 'NaN'::DOUBLE) AS abs_corr
FROM registry_numbers JOIN training_cases USING (case_id)
WHERE split = 'train'
GROUP BY feature
