-- with: labelled_scores
-- Expected and actual deaths in each country's own risk bins.
WITH binned AS (
    SELECT model, split, country, label, prob,
           (ntile(5) OVER (PARTITION BY model, split, country ORDER BY prob, score_id) - 1)::INTEGER AS bin
    FROM labelled_scores LEFT JOIN case_reports USING (case_id)
)
SELECT model, split, country, bin, count(*) AS bin_size, sum(label)::BIGINT AS deaths, sum(prob) AS expected_deaths,
       avg(label) AS pos_rate,
       sum(sum(label)) OVER (PARTITION BY model, split, country ORDER BY bin DESC)
           / nullif(sum(sum(label)) OVER (PARTITION BY model, split, country), 0) AS captured_share
FROM binned
GROUP BY model, split, country, bin
