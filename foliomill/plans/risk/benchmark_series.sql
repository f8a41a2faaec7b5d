-- The benchmark's returns with their mean and variance over 60 rows.
-- uses: current_bars
WITH gains AS (
    SELECT date, close, close / lag(close) OVER (ORDER BY date) - 1 AS benchmark_return
    FROM current_bars
    WHERE ticker = 'SPY'
    QUALIFY benchmark_return IS NOT NULL
)
SELECT *,
       CASE WHEN count(*) OVER w >= 20 THEN avg(benchmark_return) OVER w END AS rolling_mean,
       CASE WHEN count(*) OVER w >= 20 THEN var_samp(benchmark_return) OVER w END AS rolling_var
FROM gains
WINDOW w AS (ORDER BY date ROWS 59 PRECEDING)
