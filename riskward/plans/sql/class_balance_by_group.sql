-- with: cleaned_versions
-- Death rates at four levels of grouping.
SELECT (3 - grouping(country) - grouping(age) - grouping(sex))::INTEGER AS "level", country, age, sex,
       count(*) AS cases, sum(deceased_binary)::BIGINT AS deaths, avg(deceased_binary) AS death_rate
FROM cleaned_versions
WHERE NOT revised
GROUP BY ROLLUP (country, age, sex)
HAVING count(*) > 0
