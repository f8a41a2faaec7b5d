-- The nulls in each column of the feature table.
-- uses: feature_matrix
SELECT column_name, n_rows - filled AS n_nulls, 100 * n_nulls / nullif(n_rows, 0) AS null_pct,
       column_name IN ('sharpe_ratio', 'sortino_ratio', 'portfolio_beta') AS is_rolling
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM feature_matrix)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
