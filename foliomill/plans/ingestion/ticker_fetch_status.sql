-- What became of each requested ticker.
-- uses: downloaded_bars
WITH attempts AS (
    SELECT ticker, min(attempt) AS attempt
    FROM price_downloads WHERE attempt BETWEEN 0 AND 2 GROUP BY ticker
)
SELECT ticker, asset_class, attempt,
       count(date) AS n_bars, min(date) AS first_date, max(date) AS last_date,
       CASE WHEN attempt IS NULL THEN 'missing'
            WHEN n_bars = 0 THEN 'blank'
            WHEN attempt = 0 THEN 'fetched'
            ELSE 'retried' END AS status
FROM ticker_universe LEFT JOIN attempts USING (ticker) LEFT JOIN downloaded_bars USING (ticker)
GROUP BY ticker, asset_class, attempt
