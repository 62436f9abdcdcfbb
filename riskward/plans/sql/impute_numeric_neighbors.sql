-- with: registry_numbers
-- By brute force: each gap's mean over its five nearest donors.
WITH cells AS (
    SELECT *, list(coalesce(number, mean)) OVER (
        PARTITION BY split, case_id ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS rest
    FROM registry_numbers
    WHERE mean IS NOT NULL
)
SELECT gap.split, gap.case_id, feature,
       list_avg(min_by(donor.number, (round(list_distance(gap.rest, donor.rest) ^ 2, 6), donor.case_id), 5)) AS "value"
FROM cells AS gap JOIN cells AS donor USING (feature)
WHERE gap.number IS NULL AND donor.number IS NOT NULL AND donor.split = 'train'
GROUP BY ALL
