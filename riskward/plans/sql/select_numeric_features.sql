-- with: top_correlated_features, abs_correlation_matrix
-- The best correlated features that no more complete one duplicates, then the coordinates.
WITH chosen AS (
    SELECT feature, "position" AS turn
    FROM top_correlated_features AS own
    WHERE feature <> 'deceased_binary' AND NOT EXISTS (
        SELECT 1
        FROM top_correlated_features AS other JOIN abs_correlation_matrix AS pair ON pair.feature_a = other.feature
        WHERE pair.feature_b = own.feature AND pair.abs_corr > 0.8 AND other.present > own.present
    )
    UNION ALL VALUES ('latitude', 13), ('longitude', 14)
)
SELECT (row_number() OVER (ORDER BY turn) - 1)::INTEGER AS "position", feature, missing, abs_corr
FROM chosen JOIN label_correlations USING (feature)
