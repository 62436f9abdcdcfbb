-- The band of every spelling of an age, in reports and revisions.
WITH spellings AS (
    SELECT age FROM case_reports UNION SELECT age FROM case_revisions
), in_years AS (
    SELECT age,
           TRY_CAST(regexp_extract(age, '^[0-9]+') AS DOUBLE) AS first_number,
           CASE WHEN regexp_full_match(age, '[0-9]+([.][0-9]+)?') THEN first_number
                WHEN regexp_full_match(age, '[0-9]+ months?') THEN first_number / 12
                WHEN regexp_full_match(age, '[0-9]+ weeks?') THEN first_number / 52
                WHEN regexp_full_match(age, '[0-9]+ *- *[0-9]+')
                    THEN (first_number + TRY_CAST(regexp_extract(age, '[0-9]+$') AS DOUBLE)) / 2 END AS in_years,
           TRY_CAST(floor(in_years / 10) * 10 AS INTEGER) AS band_start
    FROM spellings
)
SELECT age,
       CASE WHEN age IN ('0-18', '0-19') THEN '10-19'
            WHEN age IN ('21-39') THEN '20-29'
            WHEN age IN ('23-72', '36-45') THEN '30-39'
            WHEN age IN ('8-68') THEN '40-49'
            WHEN age IN ('11-80', '16-80', '18-60', '20-70', '22-66', '30-61', '30-69') THEN '50-59'
            WHEN age IN ('15-88', '18-', '23-84', '25-89') THEN '60-69'
            WHEN age IN ('50-', '55-', '60-', '60-79') THEN '70-79'
            WHEN age IN ('50-99', '60-99', '65-', '75-') THEN '80-89'
            WHEN age IN ('80-', '80+', '85+') OR in_years >= 90 THEN '90+'
            ELSE coalesce(band_start || '-' || (band_start + 9), age) END AS age_band
FROM in_years
