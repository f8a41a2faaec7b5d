-- Daily bars from the first attempt that names each requested ticker.
WITH chosen AS (
    SELECT ticker, lower(field) AS field, cells
    FROM price_downloads
    WHERE attempt BETWEEN 0 AND 2 AND ticker IN (SELECT ticker FROM ticker_universe)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY ticker)
), dated AS (
    SELECT ticker, field, try_cast(left(cell.date, 10) AS DATE) AS date, cell.value AS value
    FROM (SELECT ticker, field, unnest(cells) AS cell FROM chosen)
    WHERE isfinite(cell.value) AND regexp_matches(cell.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT date, ticker,
       max(value) FILTER (field = 'open') AS open,
       max(value) FILTER (field = 'high') AS high,
       max(value) FILTER (field = 'low') AS low,
       max(value) FILTER (field = 'close') AS close,
       max(value) FILTER (field = 'volume') AS volume
FROM dated
WHERE date >= DATE '2022-01-01' AND date < DATE '2024-01-01'
GROUP BY date, ticker
HAVING bool_or(field = 'close')
