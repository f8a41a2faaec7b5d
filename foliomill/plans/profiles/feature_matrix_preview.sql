-- The first three rows of the feature table.
-- uses: feature_matrix
SELECT * FROM feature_matrix ORDER BY user_id, month LIMIT 3
