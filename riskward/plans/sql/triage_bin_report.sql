-- with: score_midranks
-- Each risk bin's ranks, probabilities and deaths.
SELECT model, split, bin,
       (sum(count(*)) OVER rising - count(*))::BIGINT AS min_rank, (sum(count(*)) OVER rising)::BIGINT AS max_rank,
       min(prob) AS min_prob, max(prob) AS max_prob, sum(label)::BIGINT AS num_pos_instances, count(*) AS bin_size,
       avg(label) AS pos_rate, sum(sum(label)) OVER whole / sum(count(*)) OVER whole AS overall_rate
FROM score_midranks
GROUP BY model, split, bin
WINDOW whole AS (PARTITION BY model, split), rising AS (PARTITION BY model, split ORDER BY bin)
