-- The text imports cast to their types, with the columns that could not be.
WITH cells AS (
    SELECT import_id, user_id,
           unnest(range(9)) AS place,
           unnest(['date', 'aum', 'num_positions', 'top_holding_pct', 'cash_pct', 'realized_pnl',
                   'unrealized_pnl', 'num_trades_today', 'margin_used']) AS name,
           trim(unnest([date, aum, num_positions, top_holding_pct, cash_pct, realized_pnl,
                        unrealized_pnl, num_trades_today, margin_used]), ' ') AS cell
    FROM snapshot_imports
), typed AS (
    SELECT *,
           CASE WHEN name = 'date' AND cell NOT LIKE '0000%'
                 AND regexp_full_match(cell, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
                THEN try_cast(left(cell, 10) AS DATE) END AS as_date,
           CASE WHEN name LIKE 'num%' AND regexp_full_match(cell, '[+-]?[0-9]+(\.0+)?')
                THEN try_cast(split_part(cell, '.', 1) AS BIGINT) END AS as_integer,
           CASE WHEN name <> 'date' AND name NOT LIKE 'num%' AND isfinite(try_cast(cell AS DOUBLE))
                 AND regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(cell AS DOUBLE) END AS as_number
    FROM cells
)
SELECT import_id, user_id,
       max(as_date) AS date,
       max(as_number) FILTER (name = 'aum') AS aum,
       max(as_integer) FILTER (name = 'num_positions') AS num_positions,
       max(as_number) FILTER (name = 'top_holding_pct') AS top_holding_pct,
       max(as_number) FILTER (name = 'cash_pct') AS cash_pct,
       max(as_number) FILTER (name = 'realized_pnl') AS realized_pnl,
       max(as_number) FILTER (name = 'unrealized_pnl') AS unrealized_pnl,
       max(as_integer) FILTER (name = 'num_trades_today') AS num_trades_today,
       max(as_number) FILTER (name = 'margin_used') AS margin_used,
       coalesce(string_agg(name, ',' ORDER BY place) FILTER (
           cell IS NOT NULL AND as_date IS NULL AND as_integer IS NULL AND as_number IS NULL
       ), '') AS bad_columns
FROM typed
GROUP BY import_id, user_id
