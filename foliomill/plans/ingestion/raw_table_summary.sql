-- The size and time span of each raw table.
SELECT 'portfolio_snapshots' AS table_name, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_entities, min(date) AS first_date, max(date) AS last_date
FROM portfolio_snapshots
UNION ALL
SELECT 'user_states', count(*), count(DISTINCT user_id), min(month), max(month) FROM user_states
UNION ALL
SELECT 'market_data', count(*), count(DISTINCT ticker), min(date), max(date) FROM market_data
