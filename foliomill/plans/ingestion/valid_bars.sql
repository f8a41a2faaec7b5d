-- The raw bars that break no rule, with null for a missing volume.
SELECT * REPLACE (CASE WHEN isfinite(volume) THEN volume END AS volume)
FROM market_data
WHERE ticker IS NOT NULL AND date IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND open > 0 AND low > 0 AND close > 0 AND high >= low
  AND NOT coalesce(isfinite(volume) AND volume < 0, false)
