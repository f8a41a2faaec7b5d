-- The expected archetypes of the latest month's users in each of the next 24 months.
-- uses: markov_powers
SELECT months_ahead, to_state AS archetype, sum(p) AS expected_users, avg(p) AS share
FROM current_states s JOIN markov_powers ON from_state = s.archetype
WHERE month = (SELECT max(month) FROM current_states)
GROUP BY months_ahead, to_state
