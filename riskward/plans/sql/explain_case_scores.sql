-- with: formula_scores, registry_categories, registry_numbers
-- What each feature adds to each holdout case's log odds under the stored formula.
WITH amounts AS (
    SELECT split, case_id, feature, weight AS amount FROM registry_cases JOIN model_terms ON feature = 'intercept'
    UNION ALL
    SELECT split, case_id, feature, CASE WHEN cases.category = terms.category THEN weight END
    FROM registry_categories AS cases JOIN model_terms AS terms USING (feature)
    UNION ALL
    SELECT split, case_id, feature, weight * (number - center) / spread
    FROM registry_numbers JOIN model_terms USING (feature)
),
contributions AS (
    SELECT split, case_id, feature, coalesce(sum(amount), 0) AS contribution FROM amounts GROUP BY ALL
)
SELECT
    case_id,
    feature,
    contribution,
    (row_number() OVER (PARTITION BY case_id ORDER BY round(abs(contribution), 9) DESC, feature) - 1)::INTEGER AS position,
    prob
FROM contributions JOIN formula_scores USING (split, case_id)
WHERE split = 'test'
