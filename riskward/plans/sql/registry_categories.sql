-- with: registry_cases
-- One row for each registry case and text column, gaps included, with the column's place in the table.
SELECT split, case_id, deceased_binary AS died, unnest(range(7)) AS place,
       unnest(['age', 'sex', 'admin1', 'care_setting', 'exposure', 'occupation', 'symptoms']) AS feature,
       unnest([age, sex, admin1, care_setting, exposure, occupation, symptoms]) AS category
FROM registry_cases
