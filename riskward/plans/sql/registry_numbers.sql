-- with: registry_cases
-- One row for each registry case and numeric column, with the column's training mean and deviation.
WITH cells AS (
    SELECT split, case_id, feature, nullif(cell, 'NaN'::DOUBLE) AS number,
           list_position(['chronic_disease_binary', 'symptoms_binary', 'symptom_disease_binary',
                          'travel_history_binary', 'date_confirmation_year', 'date_confirmation_month',
                          'difference_confirmation_onset', 'difference_admission_confirmation', 'latitude',
                          'longitude'], feature) - 1 AS place
    FROM (SELECT * EXCLUDE (deceased_binary) FROM registry_cases)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('_binary$|^date_|^difference_|itude$')))
), training AS (
    -- The computed average of a constant can be off in its last digit.
    SELECT feature, CASE WHEN min(number) = max(number) THEN min(number) ELSE avg(number) END AS mean,
           stddev_pop(number) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
)
SELECT * FROM cells LEFT JOIN training USING (feature)
