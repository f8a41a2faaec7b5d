-- The violations of each rule of the raw tables.
-- uses: rule_outcomes
WITH checks AS (
    SELECT table_name, unnest(map_keys(outcomes)) AS rule, unnest(map_values(outcomes)) AS broken
    FROM rule_outcomes
), steps AS (
    SELECT table_name, entity,
           date - lag(date) OVER (PARTITION BY table_name, entity ORDER BY date) AS gap
    FROM rule_outcomes
    WHERE table_name <> 'user_states' AND entity IS NOT NULL AND date IS NOT NULL
), counts AS (
    SELECT table_name, rule, count(*) FILTER (broken) AS violations FROM checks GROUP BY ALL
    UNION ALL
    SELECT table_name, 'date_gap',
           count(DISTINCT entity) FILTER (gap > if(table_name = 'market_data', 5, 1))
    FROM steps GROUP BY table_name
)
SELECT *, violations = 0 AS passed FROM counts
