-- with: category_scores
-- The ten lowest rank sums, then age and sex.
WITH ranked AS (
    SELECT feature, mutual_info, rank_mutual_info, f_score, rank_f, rank_mutual_info + rank_f AS rank_sum,
           row_number() OVER (ORDER BY rank_mutual_info + rank_f, feature) AS merit
    FROM category_scores
    WHERE origin = 'cohort'
), chosen AS (
    SELECT feature, (row_number() OVER (ORDER BY least(merit, 11), feature) - 1)::INTEGER AS "position"
    FROM ranked
    WHERE merit <= 10 OR feature IN ('age', 'sex')
)
SELECT * EXCLUDE (merit) FROM ranked LEFT JOIN chosen USING (feature)
