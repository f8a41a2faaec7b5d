-- The unbroken runs of rows below an account's earlier peak.
-- uses: account_days
WITH marked AS (
    SELECT *, aum < max(aum) OVER history AS under_water, lead(date) OVER history AS next_date
    FROM account_days
    WINDOW history AS (PARTITION BY user_id ORDER BY date)
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY user_id ORDER BY date) AS run
    FROM marked WHERE under_water
)
SELECT user_id,
       min(previous_date) AS peak_date,
       arg_min(previous_aum, date) AS peak_aum,
       first(date ORDER BY aum, date) AS trough_date,
       min(aum) AS trough_aum,
       (peak_aum - trough_aum) / peak_aum AS depth,
       arg_max_null(next_date, date) AS recovery_date,
       count(*) AS n_days,
       try_cast(sum(num_trades_today) AS BIGINT) AS n_trades
FROM runs
GROUP BY user_id, run
