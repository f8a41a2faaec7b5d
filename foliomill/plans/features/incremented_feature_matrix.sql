-- The feature table, marking the rows that only snapshots received since December 2023 bring.
-- uses: feature_matrix
WITH arrivals AS (
    SELECT user_id, date_trunc('month', date)::DATE AS month,
           min(received_at) >= TIMESTAMPTZ '2023-12-01 00:00:00+00' AS is_new
    FROM valid_snapshots GROUP BY ALL
)
SELECT * FROM feature_matrix JOIN arrivals USING (user_id, month)
