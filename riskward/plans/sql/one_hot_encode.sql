-- with: category_slots
-- The slots that each case sets.
SELECT split, case_id, (SELECT count(*) FROM category_slots)::INTEGER AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
FROM registry_categories LEFT JOIN category_slots USING (feature, category)
GROUP BY split, case_id
