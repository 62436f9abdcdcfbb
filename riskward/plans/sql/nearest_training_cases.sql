-- with: case_distances
-- Each holdout case's five nearest training cases.
SELECT case_id, (row_number() OVER (PARTITION BY case_id ORDER BY rounded, neighbor_id))::INTEGER AS "position",
       neighbor_id, neighbor_label, distance
FROM case_distances
WHERE split = 'test'
QUALIFY "position" <= 5
