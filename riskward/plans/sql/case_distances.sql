-- with: prepare_feature_matrix
-- By brute force: the distance of every case to every training case.
SELECT own.split, own.case_id, own.label, other.case_id AS neighbor_id, other.label AS neighbor_label,
       list_distance(own.features, other.features) AS distance, round(distance ^ 2, 6) AS rounded
FROM prepare_feature_matrix AS own JOIN prepare_feature_matrix AS other ON other.split = 'train'
