-- Monthly trade frequency, reaction score, deposit regularity and weekend trading.
-- uses: account_days, deposit_intervals
WITH months AS (
    SELECT user_id, month,
           avg(num_trades_today) AS trade_frequency,
           avg(daily_return * next_trades) - avg(daily_return) * avg(next_trades) AS covariance,
           stddev_samp(daily_return) * stddev_samp(next_trades) AS spread,
           NOT bool_or(from_zero) AND count(daily_return) > 1 AND count(next_trades) > 1 AS scored,
           sum(weekend_trades) / greatest(sum(num_trades_today), 1) AS weekend_trade_ratio
    FROM account_days
    GROUP BY user_id, month
), regularity AS (
    SELECT user_id, stddev_pop(gap_rows) AS deposit_regularity
    FROM deposit_intervals GROUP BY user_id HAVING count(*) >= 3
)
SELECT user_id, month, trade_frequency,
       CASE WHEN scored THEN least(greatest(covariance / greatest(spread, 1e-10), -1), 1) END
           AS drs,
       deposit_regularity, weekend_trade_ratio
FROM months LEFT JOIN regularity USING (user_id)
