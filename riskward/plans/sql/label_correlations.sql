-- with: cohort_numbers
-- Each numeric column's correlation with death.
SELECT feature, nullif(round(abs(corr(number, died)), 9), 'NaN'::DOUBLE) AS abs_corr,
       count(number) AS present, count(*) - count(number) AS missing
FROM cohort_numbers
GROUP BY feature
