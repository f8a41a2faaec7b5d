-- Each pair of one user's labels in adjacent months, dated in the later one.
-- uses: current_states
SELECT a.user_id, b.month, a.archetype AS from_state, b.archetype AS to_state
FROM current_states a
JOIN current_states b ON b.user_id = a.user_id AND b.month = a.month + INTERVAL 1 MONTH
