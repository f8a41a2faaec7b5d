-- Each current snapshot beside its neighbours, with the signals that follow from them.
-- uses: current_snapshots
SELECT *,
       date_trunc('month', date)::DATE AS month,
       row_number() OVER history AS place,
       lag(date) OVER history AS previous_date,
       lag(aum) OVER history AS previous_aum,
       lead(num_trades_today) OVER history AS next_trades,
       aum / nullif(previous_aum, 0) - 1 AS daily_return,
       coalesce(previous_aum = 0 AND aum > 0, false) AS from_zero,
       coalesce(daily_return > 0.02, false) OR from_zero AS is_deposit,
       if(isodow(date) >= 6, num_trades_today, 0) AS weekend_trades,
       if(num_positions = 1, 1,
          top_holding_pct ^ 2 + (1 - top_holding_pct) ^ 2 / (num_positions - 1)) AS daily_hhi
FROM current_snapshots
WINDOW history AS (PARTITION BY user_id ORDER BY date)
