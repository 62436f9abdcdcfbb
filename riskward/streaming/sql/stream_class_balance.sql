-- with: cleaned_versions
-- The cohort of the latest revisions, by week of confirmation.
SELECT date_trunc('week', date_confirmation)::DATE AS week_start, count(*) AS cases,
       sum(deceased_binary)::BIGINT AS deaths, avg(deceased_binary) AS death_rate
FROM cleaned_versions
WHERE revised
GROUP BY ALL
