-- The raw snapshots that break no rule.
SELECT *
FROM portfolio_snapshots
WHERE user_id IS NOT NULL AND date IS NOT NULL
  AND isfinite(aum) AND aum >= 0
  AND num_positions >= 1
  AND top_holding_pct BETWEEN 0 AND 1
  AND cash_pct BETWEEN 0 AND 1
  AND isfinite(realized_pnl) AND isfinite(unrealized_pnl)
  AND num_trades_today >= 0
  AND isfinite(margin_used) AND margin_used >= 0
