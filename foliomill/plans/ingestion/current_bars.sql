-- The valid bar received last for each ticker and day.
-- uses: valid_bars
SELECT *
FROM valid_bars
QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY received_at DESC, close DESC, open DESC, high DESC, low DESC, volume DESC NULLS LAST
) = 1
