-- The raw labels that break no rule, dated on the first of their month.
SELECT * REPLACE (date_trunc('month', month)::DATE AS month)
FROM user_states
WHERE user_id IS NOT NULL AND month IS NOT NULL
  AND archetype IN ('casual', 'active', 'high_value', 'churned')
  AND initial_archetype IN ('casual', 'active', 'high_value', 'churned')
