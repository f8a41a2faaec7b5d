-- The archetypes of each monthly cohort by months since entry.
-- uses: current_states
WITH cohorts AS (
    SELECT user_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM current_states GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since_entry,
       archetype, count(*) AS users, cohort_size, users / cohort_size AS share
FROM current_states JOIN cohorts USING (user_id)
GROUP BY cohort_month, month, archetype, cohort_size
