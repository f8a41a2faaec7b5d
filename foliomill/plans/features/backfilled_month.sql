-- June 2023 of the feature table.
-- uses: feature_matrix
SELECT * FROM feature_matrix WHERE month = DATE '2023-06-01'
