-- The users whose last balance is below their first, by initial archetype.
-- uses: current_snapshots, current_states
WITH balances AS (
    SELECT user_id, arg_max(aum, date) < arg_min(aum, date) AS decayed
    FROM current_snapshots GROUP BY user_id
), entries AS (
    SELECT user_id, arg_min(initial_archetype, month) AS initial_archetype
    FROM current_states GROUP BY user_id
)
SELECT initial_archetype, count(*) AS users, count(*) FILTER (decayed) AS decayed_users,
       decayed_users / users AS decay_share
FROM balances JOIN entries USING (user_id)
GROUP BY initial_archetype
