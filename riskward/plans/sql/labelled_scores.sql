-- The scores whose label is known.
SELECT * FROM model_scores WHERE label IS NOT NULL
