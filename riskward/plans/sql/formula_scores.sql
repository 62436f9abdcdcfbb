-- with: registry_categories, registry_numbers
-- Every registry case's probability under the stored formula.
WITH contributions AS (
    SELECT split, case_id, coalesce(weight, 0) AS amount
    FROM registry_cases LEFT JOIN model_terms ON feature = 'intercept'
    UNION ALL
    SELECT split, case_id, weight FROM registry_categories JOIN model_terms USING (feature, category)
    UNION ALL
    SELECT split, case_id, weight * (number - center) / spread FROM registry_numbers JOIN model_terms USING (feature)
)
SELECT split, case_id, 1 / (1 + exp(-sum(amount))) AS prob, (prob > 0.5)::INTEGER AS prediction
FROM contributions
GROUP BY split, case_id
