-- Whether the downloaded bars may be published.
-- uses: downloaded_bars
WITH tickers AS (
    SELECT count(*) AS bars,
           count(*) FILTER (close <= 0) AS closes,
           count(*) FILTER (volume IS NULL OR volume < 0) AS volumes
    FROM downloaded_bars
    GROUP BY ticker
)
SELECT count(*) AS n_tickers,
       coalesce(sum(bars), 0)::BIGINT AS n_rows,
       min(bars) AS min_rows,
       max(bars) AS max_rows,
       count(*) FILTER (bars NOT BETWEEN 490 AND 520) AS odd_length_tickers,
       coalesce(sum(closes), 0)::BIGINT AS bad_closes,
       coalesce(sum(volumes), 0)::BIGINT AS bad_volumes,
       n_tickers >= 45 AND bad_closes = 0 AND bad_volumes = 0 AS passed
FROM tickers
