-- with: registry_categories
-- The slot and code of every training category, and whether it is its column's commonest.
SELECT feature, category,
       (row_number() OVER (ORDER BY place, category) - 1)::INTEGER AS slot,
       (row_number() OVER (PARTITION BY place ORDER BY category) - 1)::INTEGER AS code,
       row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, category) = 1 AS is_mode
FROM registry_categories
WHERE split = 'train' AND category IS NOT NULL
GROUP BY place, feature, category
