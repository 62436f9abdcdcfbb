-- with: category_scores
-- The training cases' categorical features by F score.
SELECT feature, f_score, rank_f FROM category_scores WHERE origin = 'registry'
