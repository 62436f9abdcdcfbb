-- with: case_distances, stratified_folds
-- Five-fold accuracy of the vote of four, five and six neighbours.
WITH ballots AS (
    SELECT left_out, d.case_id, label, min_by(neighbor_label, (rounded, neighbor_id), 6) AS votes
    FROM case_distances AS d
    JOIN stratified_folds AS voter ON voter.case_id = neighbor_id
    JOIN range(5) AS folds (left_out) ON left_out <> voter.fold_5
    WHERE split = 'train'
    GROUP BY ALL
), by_fold AS (
    SELECT k, left_out, fold_5 = left_out AS validates,
           avg(((2 * list_sum(votes[:k]) > k)::INTEGER = label)::INTEGER) AS accuracy
    FROM (SELECT *, unnest([4, 5, 6]) AS k FROM ballots) JOIN stratified_folds USING (case_id)
    GROUP BY ALL
), scores AS (
    SELECT k, avg(accuracy) FILTER (validates) AS validation_accuracy,
           avg(accuracy) FILTER (NOT validates) AS train_accuracy
    FROM by_fold
    GROUP BY k
)
SELECT *, row_number() OVER (ORDER BY round(validation_accuracy, 12) DESC, k) = 1 AS is_best
FROM scores
WHERE (SELECT least(sum(deceased_binary), sum(1 - deceased_binary)) FROM training_cases) >= 5
