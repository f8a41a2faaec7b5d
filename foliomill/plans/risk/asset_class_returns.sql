-- Equal-weighted daily return and growth index of each asset class.
-- uses: current_bars
WITH gains AS (
    SELECT asset_class, date, close / lag(close) OVER history - 1 AS gain
    FROM current_bars JOIN ticker_universe USING (ticker)
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
    QUALIFY date - lag(date) OVER history <= 5
)
SELECT asset_class, date, count(*) AS n_tickers, avg(gain) AS class_return,
       product(1 + avg(gain)) OVER (PARTITION BY asset_class ORDER BY date) AS growth_index
FROM gains
GROUP BY asset_class, date
