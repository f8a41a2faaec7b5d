-- The current snapshots with the newest valid import of each key upserted.
-- uses: current_snapshots, coerced_imports
WITH updates AS (
    SELECT * EXCLUDE (import_id, bad_columns)
    FROM coerced_imports
    WHERE user_id IS NOT NULL AND date IS NOT NULL AND aum >= 0 AND num_positions >= 1
      AND top_holding_pct BETWEEN 0 AND 1 AND cash_pct BETWEEN 0 AND 1
      AND realized_pnl IS NOT NULL AND unrealized_pnl IS NOT NULL
      AND num_trades_today >= 0 AND margin_used >= 0
    QUALIFY import_id = max(import_id) OVER (PARTITION BY user_id, date)
)
SELECT u.*, CASE WHEN t.aum IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM updates u LEFT JOIN current_snapshots t USING (user_id, date)
UNION ALL
SELECT * EXCLUDE (received_at), 'kept'
FROM current_snapshots ANTI JOIN updates USING (user_id, date)
