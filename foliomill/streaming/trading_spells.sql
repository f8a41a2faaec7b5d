-- The runs of trade dates that lie at most 30 days apart.
-- uses: current_snapshots
WITH trades AS (
    SELECT *, date - lag(date) OVER (PARTITION BY user_id ORDER BY date) AS pause
    FROM current_snapshots WHERE num_trades_today > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY user_id ORDER BY date) AS spell
    FROM trades
), seen AS (
    SELECT user_id, max(date) AS last_seen FROM current_snapshots GROUP BY user_id
)
SELECT user_id, min(date) AS first_trade, max(date) AS last_trade, count(*) AS trade_days,
       try_cast(sum(num_trades_today) AS BIGINT) AS n_trades,
       last_seen - last_trade > 30 AS went_quiet
FROM numbered JOIN seen USING (user_id)
GROUP BY user_id, spell, last_seen
