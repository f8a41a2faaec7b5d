-- The keys with more than one valid row.
-- uses: valid_snapshots, valid_states, valid_bars
SELECT 'portfolio_snapshots' AS table_name, user_id AS entity, date, count(*) AS n_rows,
       count(DISTINCT (aum, num_positions, top_holding_pct, cash_pct, realized_pnl,
                       unrealized_pnl, num_trades_today, margin_used)) AS n_versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM valid_snapshots GROUP BY user_id, date HAVING count(*) > 1
UNION ALL
SELECT 'user_states', user_id, month, count(*), count(DISTINCT (archetype, initial_archetype)),
       min(received_at), max(received_at)
FROM valid_states GROUP BY user_id, month HAVING count(*) > 1
UNION ALL
SELECT 'market_data', ticker, date, count(*), count(DISTINCT (open, high, low, close, volume)),
       min(received_at), max(received_at)
FROM valid_bars GROUP BY ticker, date HAVING count(*) > 1
