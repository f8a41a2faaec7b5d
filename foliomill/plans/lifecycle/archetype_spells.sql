-- The unbroken stays in one archetype.
-- uses: current_states
WITH runs AS (
    SELECT *, year(month) * 12 + month(month)
              - row_number() OVER (PARTITION BY user_id, archetype ORDER BY month) AS run
    FROM current_states
), spells AS (
    SELECT user_id, min(month) AS start_month, max(month) AS end_month, archetype,
           count(*)::INTEGER AS n_months
    FROM runs GROUP BY user_id, archetype, run
)
SELECT s.*,
       (row_number() OVER (PARTITION BY s.user_id ORDER BY start_month))::INTEGER AS spell_number,
       n.archetype AS next_archetype
FROM spells s
LEFT JOIN current_states n ON n.user_id = s.user_id AND n.month = end_month + INTERVAL 1 MONTH
