-- Every raw row with a map that says, for each rule of its table, whether it is broken.
SELECT 'portfolio_snapshots' AS table_name, user_id AS entity, date, received_at, MAP {
    'missing:user_id': user_id IS NULL,
    'missing:date': date IS NULL,
    'missing:aum': isfinite(aum) IS NOT TRUE,
    'missing:num_positions': num_positions IS NULL,
    'missing:top_holding_pct': isfinite(top_holding_pct) IS NOT TRUE,
    'missing:cash_pct': isfinite(cash_pct) IS NOT TRUE,
    'missing:realized_pnl': isfinite(realized_pnl) IS NOT TRUE,
    'missing:unrealized_pnl': isfinite(unrealized_pnl) IS NOT TRUE,
    'missing:num_trades_today': num_trades_today IS NULL,
    'missing:margin_used': isfinite(margin_used) IS NOT TRUE,
    'range:aum': isfinite(aum) AND aum < 0,
    'range:num_positions': num_positions < 1,
    'range:top_holding_pct': isfinite(top_holding_pct) AND top_holding_pct NOT BETWEEN 0 AND 1,
    'range:cash_pct': isfinite(cash_pct) AND cash_pct NOT BETWEEN 0 AND 1,
    'range:num_trades_today': num_trades_today < 0,
    'range:margin_used': isfinite(margin_used) AND margin_used < 0
} AS outcomes
FROM portfolio_snapshots
UNION ALL
SELECT 'user_states', user_id, month, received_at, MAP {
    'missing:user_id': user_id IS NULL,
    'missing:month': month IS NULL,
    'missing:archetype': archetype IS NULL,
    'missing:initial_archetype': initial_archetype IS NULL,
    'allowed:archetype': archetype NOT IN ('casual', 'active', 'high_value', 'churned'),
    'allowed:initial_archetype':
        initial_archetype NOT IN ('casual', 'active', 'high_value', 'churned')
}
FROM user_states
UNION ALL
SELECT 'market_data', ticker, date, received_at, MAP {
    'missing:date': date IS NULL,
    'missing:ticker': ticker IS NULL,
    'missing:open': isfinite(open) IS NOT TRUE,
    'missing:high': isfinite(high) IS NOT TRUE,
    'missing:low': isfinite(low) IS NOT TRUE,
    'missing:close': isfinite(close) IS NOT TRUE,
    'range:open': isfinite(open) AND open <= 0,
    'range:high': isfinite(high) AND high <= 0,
    'range:low': isfinite(low) AND low <= 0,
    'range:close': isfinite(close) AND close <= 0,
    'range:volume': isfinite(volume) AND volume < 0,
    'high_low': isfinite(high) AND isfinite(low) AND high < low
}
FROM market_data
