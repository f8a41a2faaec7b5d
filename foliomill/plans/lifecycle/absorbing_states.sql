-- The moves from each archetype, and how many of them leave it.
-- uses: archetype_moves
SELECT from_state AS state, count(*) AS transitions,
       count(*) FILTER (to_state <> from_state) AS exits, exits = 0 AS is_absorbing
FROM archetype_moves
GROUP BY from_state
