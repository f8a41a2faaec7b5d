-- The observed moves against the probabilities that planning assumes.
-- uses: transition_matrix
WITH planning(from_state, to_state, p) AS (
    VALUES ('casual', 'casual', 0.97), ('casual', 'active', 0.02), ('casual', 'churned', 0.01),
           ('active', 'active', 0.94), ('active', 'high_value', 0.05), ('active', 'churned', 0.01),
           ('high_value', 'high_value', 0.99), ('high_value', 'churned', 0.01),
           ('churned', 'churned', 1)
)
SELECT from_state, to_state, n,
       coalesce(p, 0)::DOUBLE AS assumed,
       sum(n) OVER (PARTITION BY from_state) * assumed AS expected_n,
       (n - expected_n) / nullif(sqrt(expected_n * (1 - assumed)), 0) AS z_score,
       coalesce(z_score BETWEEN -3 AND 3, n = expected_n) AS consistent
FROM transition_matrix LEFT JOIN planning USING (from_state, to_state)
