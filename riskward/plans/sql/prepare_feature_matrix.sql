-- with: filled_categories, registry_numbers
-- Every case's indicators and standardised numbers.
WITH indicators AS (
    SELECT split, case_id, list((own.category = known.category)::DOUBLE ORDER BY slot) AS indicators
    FROM filled_categories AS own JOIN category_slots AS known USING (feature)
    GROUP BY split, case_id
), spreads AS (
    SELECT feature, nullif(stddev_pop(coalesce(number, mean)), 0) AS spread
    FROM registry_numbers WHERE split = 'train' GROUP BY feature
), numbers AS (
    SELECT split, case_id, list(coalesce(number - mean, 0) / coalesce(spread, 1) ORDER BY place) AS numbers
    FROM registry_numbers LEFT JOIN spreads USING (feature)
    GROUP BY split, case_id
)
SELECT split, case_id, deceased_binary AS label, list_concat(i.indicators, n.numbers) AS features
FROM registry_cases LEFT JOIN indicators AS i USING (split, case_id) JOIN numbers AS n USING (split, case_id)
