-- The features of users about to move up, against those of users about to stay.
-- uses: feature_values, archetype_moves
WITH cells AS (
    SELECT unnest(['casual', 'active']) AS from_state, feature
    FROM (SELECT DISTINCT feature FROM feature_values WHERE feature <> 'deposit_regularity')
), outcomes AS (
    SELECT from_state, feature, value, to_state <> from_state AS upgraded
    FROM feature_values f
    JOIN archetype_moves m ON m.user_id = f.user_id AND m.month = f.month + INTERVAL 1 MONTH
    WHERE to_state IN (from_state, 'active', 'high_value')
)
SELECT from_state, feature,
       count(value) FILTER (upgraded) AS n_upgraded, count(value) FILTER (NOT upgraded) AS n_stayed,
       avg(value) FILTER (upgraded) AS mean_upgraded,
       avg(value) FILTER (NOT upgraded) AS mean_stayed,
       CASE WHEN min(value) < max(value)
            THEN (mean_upgraded - mean_stayed) / stddev_samp(value) END AS effect_size
FROM cells LEFT JOIN outcomes USING (from_state, feature)
GROUP BY from_state, feature
