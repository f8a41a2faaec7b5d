-- Returns and rolling metrics of each series on each trading day.
-- uses: value_series, benchmark_series
WITH gains AS (
    SELECT *,
           lag(value) OVER (PARTITION BY kind, entity ORDER BY date) AS previous,
           value / nullif(previous, 0) - 1 AS daily_return,
           daily_return - 0.045::DOUBLE / 252 AS excess_return,
           CASE WHEN daily_return < 0 THEN daily_return
                WHEN daily_return >= 0 OR (previous = 0 AND value > 0) THEN 0
           END AS downside_return
    FROM value_series JOIN benchmark_series USING (date)
)
SELECT kind, entity, date, daily_return, excess_return, downside_return, benchmark_return,
       count(daily_return) OVER w90 AS ratio_returns,
       count(daily_return) OVER w60 AS beta_returns,
       CASE WHEN ratio_returns >= 30 THEN sqrt(252) * avg(excess_return) OVER w90
           / greatest(stddev_samp(daily_return) OVER w90, 1e-10) END AS sharpe_ratio,
       CASE WHEN ratio_returns >= 30 THEN sqrt(252) * avg(excess_return) OVER w90
           / greatest(stddev_samp(downside_return) OVER w90, 1e-10) END AS sortino_ratio,
       CASE WHEN beta_returns >= 20 THEN least(greatest(
           (avg(daily_return * benchmark_return) OVER w60
            - avg(daily_return) OVER w60 * rolling_mean) / greatest(rolling_var, 1e-10), -5
       ), 5) END AS portfolio_beta
FROM gains
WINDOW w90 AS (PARTITION BY kind, entity ORDER BY date ROWS 89 PRECEDING),
       w60 AS (PARTITION BY kind, entity ORDER BY date ROWS 59 PRECEDING)
