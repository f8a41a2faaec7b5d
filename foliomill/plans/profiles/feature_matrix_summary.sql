-- The size of the feature table and its null rate outside the rolling metrics.
-- uses: feature_null_profile
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT month) AS n_months,
       (SELECT avg(null_pct) FROM feature_null_profile WHERE NOT is_rolling) AS non_rolling_null_pct
FROM feature_matrix
