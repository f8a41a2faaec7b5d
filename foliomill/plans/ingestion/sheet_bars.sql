-- One bar per row of the price sheets and ticker in their column names.
WITH cells AS (
    SELECT line, download_id, price AS date,
           split_part(name, '_', 1) AS field,
           upper(substr(name, strpos(name, '_') + 1)) AS ticker,
           CASE WHEN isfinite(cell) THEN cell END AS value
    FROM (SELECT row_number() OVER () AS line, * FROM price_sheets)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^(?:open|high|low|close|volume)_')))
)
SELECT download_id, date, ticker,
       max(value) FILTER (field = 'open') AS open,
       max(value) FILTER (field = 'high') AS high,
       max(value) FILTER (field = 'low') AS low,
       max(value) FILTER (field = 'close') AS close,
       max(value) FILTER (field = 'volume') AS volume
FROM cells
GROUP BY line, download_id, date, ticker
