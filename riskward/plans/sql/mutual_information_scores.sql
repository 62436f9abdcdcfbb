-- with: category_scores
-- The training cases' categorical features by mutual information.
SELECT feature, categories, mutual_info, rank_mutual_info FROM category_scores WHERE origin = 'registry'
