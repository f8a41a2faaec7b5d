-- How long each user lasted, and whether they churned.
-- uses: current_states
SELECT user_id, min(month) AS entry_month, arg_min(archetype, month) AS entry_archetype,
       coalesce(min(month) FILTER (archetype = 'churned'), max(month)) AS end_month,
       date_diff('month', entry_month, end_month)::INTEGER AS duration_months,
       bool_or(archetype = 'churned') AS churned
FROM current_states
GROUP BY user_id
HAVING entry_archetype <> 'churned'
