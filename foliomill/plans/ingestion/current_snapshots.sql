-- The valid snapshot received last for each user and day.
-- uses: valid_snapshots
SELECT *
FROM valid_snapshots
QUALIFY row_number() OVER (
    PARTITION BY user_id, date
    ORDER BY received_at DESC, aum DESC, num_positions DESC, top_holding_pct DESC, cash_pct DESC,
             realized_pnl DESC, unrealized_pnl DESC, num_trades_today DESC, margin_used DESC
) = 1
