-- with: category_slots
-- The registry's categories with gaps at the commonest training value.
SELECT split, case_id, own.feature, coalesce(own.category, commonest.category) AS category
FROM registry_categories AS own
LEFT JOIN category_slots AS commonest ON own.feature = commonest.feature AND is_mode
