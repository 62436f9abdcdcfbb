-- with: filled_categories
-- The filled categories, one row for each case.
SELECT * FROM filled_categories
PIVOT (first(category) FOR feature IN ('age', 'sex', 'admin1', 'care_setting', 'exposure', 'occupation', 'symptoms'))
