-- Day-to-day behaviour in the months labelled with each archetype.
-- uses: account_days, current_states
SELECT archetype, count(*) AS n_days, count(DISTINCT user_id) AS n_users,
       min(aum) AS min_aum, max(aum) AS max_aum,
       min(num_positions) AS min_positions, max(num_positions) AS max_positions,
       avg((num_trades_today > 0)::INTEGER) AS trade_day_share,
       avg((margin_used > 0)::INTEGER) AS margin_day_share,
       avg(cash_pct) AS mean_cash_pct,
       avg(daily_return) AS mean_return, stddev_samp(daily_return) AS return_std,
       stddev_samp(realized_pnl / nullif(aum, 0)) AS pnl_scale
FROM account_days JOIN current_states USING (user_id, month)
GROUP BY archetype
