-- The current bars with the newest valid sheet bar of each key upserted.
-- uses: current_bars, sheet_bars
WITH updates AS (
    SELECT * EXCLUDE (download_id)
    FROM sheet_bars
    WHERE date IS NOT NULL AND open > 0 AND low > 0 AND close > 0 AND high >= low
      AND coalesce(volume, 0) >= 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY download_id DESC, close DESC, open DESC, high DESC, low DESC,
                 volume DESC NULLS LAST
    ) = 1
)
SELECT u.*, CASE WHEN t.close IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM updates u LEFT JOIN current_bars t USING (ticker, date)
UNION ALL
SELECT * EXCLUDE (received_at), 'kept' FROM current_bars ANTI JOIN updates USING (ticker, date)
