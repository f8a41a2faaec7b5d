-- The initial archetypes in the earliest labelled month.
-- uses: current_states
SELECT initial_archetype AS archetype, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM current_states
WHERE month = (SELECT min(month) FROM current_states)
GROUP BY initial_archetype
