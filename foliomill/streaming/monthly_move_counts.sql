-- The moves between archetypes in each month.
-- uses: archetype_moves
SELECT month, from_state, to_state, count(*) AS n FROM archetype_moves GROUP BY ALL
