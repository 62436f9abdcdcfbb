-- with: category_slots, registry_numbers
-- The name of every slot.
SELECT slot, feature, category, code, feature || '_' || category AS name FROM category_slots
UNION ALL
SELECT DISTINCT (place + (SELECT count(*) FROM category_slots))::INTEGER, feature, NULL::VARCHAR, NULL::INTEGER, feature
FROM registry_numbers
