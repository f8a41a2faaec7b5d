-- The valid label received last for each user and month.
-- uses: valid_states
SELECT *
FROM valid_states
QUALIFY row_number() OVER (
    PARTITION BY user_id, month ORDER BY received_at DESC, archetype DESC, initial_archetype DESC
) = 1
