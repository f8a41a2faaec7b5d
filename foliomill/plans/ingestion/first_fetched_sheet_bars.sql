-- For each request and ticker, the bars of the first of three attempts in which it has a close.
-- uses: sheet_bars
WITH refreshes AS (
    SELECT download_id, min(date) AS first_date,
           row_number() OVER (PARTITION BY min(date) ORDER BY download_id) - 1 AS attempt
    FROM sheet_bars GROUP BY download_id HAVING min(date) IS NOT NULL
), chosen AS (
    SELECT * FROM sheet_bars JOIN refreshes USING (download_id)
    WHERE attempt <= 2 AND close IS NOT NULL AND ticker IN (SELECT ticker FROM ticker_universe)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY first_date, ticker)
)
SELECT first_date, date, ticker, open, high, low, close, volume
FROM chosen
WHERE date >= DATE '2022-01-01' AND date < DATE '2024-01-01'
QUALIFY row_number() OVER (
    PARTITION BY first_date, ticker, date
    ORDER BY close DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             volume DESC NULLS LAST
) = 1
