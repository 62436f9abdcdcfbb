-- with: case_distances
-- The vote of every case's five nearest training cases.
SELECT split, case_id, label, (prob > 0.5)::INTEGER AS prediction, prob
FROM (
    SELECT split, case_id, label, list_avg(min_by(neighbor_label, (rounded, neighbor_id), 5)) AS prob
    FROM case_distances
    GROUP BY ALL
)
