-- Consecutive dates of an account or ticker that lie too far apart.
-- uses: current_snapshots, current_bars
WITH histories AS (
    SELECT 'portfolio_snapshots' AS table_name, user_id AS entity, date, 1 AS allowed
    FROM current_snapshots
    UNION ALL
    SELECT 'market_data', ticker, date, 5 FROM current_bars
)
SELECT table_name, entity,
       lag(date) OVER (PARTITION BY table_name, entity ORDER BY date) AS date_before,
       date AS date_after,
       (date_after - date_before)::INTEGER AS gap_days
FROM histories
QUALIFY gap_days > allowed
