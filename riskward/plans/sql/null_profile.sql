-- Values and gaps of every column of the line list.
WITH cells AS (
    SELECT COLUMNS(* EXCLUDE (latitude, longitude)) IS NOT NULL,
           coalesce(NOT isnan(latitude), false) AS latitude,
           coalesce(NOT isnan(longitude), false) AS longitude
    FROM case_reports
)
SELECT column_name,
       count(*) AS total,
       count(*) FILTER (filled) AS present,
       count(*) FILTER (NOT filled) AS missing,
       count(*) FILTER (NOT filled) / count(*) AS missing_share
FROM (UNPIVOT cells ON COLUMNS(*) INTO NAME column_name VALUE filled)
GROUP BY column_name
