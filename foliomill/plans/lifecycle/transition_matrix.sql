-- Count and probability of each of the 16 moves.
-- uses: archetype_moves
WITH cells AS (
    SELECT from_state, unnest(['casual', 'active', 'high_value', 'churned']) AS to_state
    FROM unnest(['casual', 'active', 'high_value', 'churned']) t(from_state)
)
SELECT from_state, to_state, count(month) AS n,
       n / nullif(sum(n) OVER (PARTITION BY from_state), 0) AS probability
FROM cells LEFT JOIN archetype_moves USING (from_state, to_state)
GROUP BY from_state, to_state
