-- with: registry_categories, sparse_column_screen
-- Mutual information and F score, with their ranks, of the registry's and of the cohort's categorical features.
WITH cells AS (
    SELECT 'registry' AS origin, feature, category, died FROM registry_categories WHERE split = 'train'
    UNION ALL
    SELECT 'cohort', feature, category, died
    FROM cohort_categories JOIN sparse_column_screen ON feature = column_name AND kept
), modes AS (
    SELECT origin, feature, category AS commonest FROM cells WHERE category IS NOT NULL
    GROUP BY origin, feature, category
    QUALIFY row_number() OVER (PARTITION BY origin, feature ORDER BY count(*) DESC, category) = 1
), coded AS (
    SELECT origin, feature, died,
           dense_rank() OVER (PARTITION BY origin, feature ORDER BY coalesce(category, commonest)) - 1 AS code
    FROM cells JOIN modes USING (origin, feature)
), terms AS (
    SELECT *,
           ln(count(*) OVER (PARTITION BY origin, feature, code, died) * count(*) OVER (PARTITION BY origin, feature)
              / count(*) OVER (PARTITION BY origin, feature, code)
              / count(*) OVER (PARTITION BY origin, feature, died)) AS information,
           avg(code) OVER (PARTITION BY origin, feature, died) AS class_mean,
           avg(code) OVER (PARTITION BY origin, feature) AS mean
    FROM coded
), scores AS (
    SELECT origin, feature, max(code) + 1 AS categories, round(greatest(favg(information), 0), 12) AS mutual_info,
           CASE WHEN min(died) < max(died) THEN
               round(fsum((class_mean - mean) ^ 2) * (count(*) - 2) / nullif(fsum((code - class_mean) ^ 2), 0), 9)
           END AS f_score
    FROM terms
    GROUP BY origin, feature
)
SELECT *,
       (row_number() OVER (PARTITION BY origin ORDER BY mutual_info DESC, feature) - 1)::INTEGER AS rank_mutual_info,
       (row_number() OVER (PARTITION BY origin ORDER BY f_score DESC NULLS LAST, feature) - 1)::INTEGER AS rank_f
FROM scores
