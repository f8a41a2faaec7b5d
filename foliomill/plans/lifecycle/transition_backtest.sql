-- Each month's moves scored under the smoothed shares of all earlier ones.
-- uses: archetype_moves
WITH choices AS (
    SELECT month, from_state, unnest(['casual', 'active', 'high_value', 'churned']) AS target
    FROM (SELECT DISTINCT month, from_state FROM archetype_moves)
), forecasts AS (
    SELECT c.month, c.from_state, c.target,
           (count(*) FILTER (e.to_state = c.target) + 1) / (count(e.to_state) + 4) AS p
    FROM choices c LEFT JOIN archetype_moves e ON e.from_state = c.from_state AND e.month < c.month
    GROUP BY ALL
), scores AS (
    SELECT month,
           first(target ORDER BY p DESC, target) = to_state AS hit,
           -ln(max(p) FILTER (target = to_state)) AS loss,
           sum((p - (target = to_state)::INTEGER) ^ 2) AS squared_error
    FROM archetype_moves JOIN forecasts USING (month, from_state)
    GROUP BY user_id, month, to_state
)
SELECT month, count(*) AS n_moves, avg(hit::INTEGER) AS accuracy, avg(loss) AS log_loss,
       avg(squared_error) AS brier
FROM scores
GROUP BY month
