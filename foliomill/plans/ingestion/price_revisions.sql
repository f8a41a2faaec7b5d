-- The downloaded closes of each ticker that loading would accept, against the stored ones.
-- uses: downloaded_bars, current_bars
WITH judged AS (
    SELECT ticker, date, close,
           coalesce(open > 0 AND low > 0 AND close > 0 AND high >= low, false)
               AND NOT coalesce(volume < 0, false) AS valid
    FROM downloaded_bars
), closes AS (
    SELECT ticker, date, valid, CASE WHEN valid THEN d.close END AS fresh, s.close AS kept
    FROM judged d FULL JOIN current_bars s USING (ticker, date)
), changes AS (
    SELECT ticker, date, fresh / kept AS factor,
           abs((fresh / lag(fresh) OVER w) / (kept / lag(kept) OVER w) - 1) AS return_change
    FROM closes
    WHERE fresh > 0 AND kept > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, count(fresh + kept) AS shared_bars,
       count(*) FILTER (fresh <> kept) AS restated_bars,
       count(fresh) - count(fresh + kept) AS added_bars,
       count(kept) - count(fresh + kept) AS lost_bars,
       count(*) FILTER (NOT valid) AS rejected_bars,
       min(factor) AS min_factor, max(factor) AS max_factor, max(return_change) AS max_return_change
FROM closes LEFT JOIN changes USING (ticker, date)
GROUP BY ticker
