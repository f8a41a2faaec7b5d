-- Account balances and ticker closes as one kind of series.
-- uses: current_snapshots, current_bars
SELECT 'account' AS kind, user_id AS entity, date, aum AS value FROM current_snapshots
UNION ALL
SELECT 'ticker', ticker, date, close FROM current_bars
