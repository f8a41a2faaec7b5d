-- The probability of being in each archetype 1 to 24 months after starting in each.
-- uses: transition_matrix
WITH RECURSIVE step AS (
    SELECT from_state, to_state, coalesce(probability, (from_state = to_state)::DOUBLE) AS p
    FROM transition_matrix
), powers AS (
    SELECT 1 AS months_ahead, * FROM step
    UNION ALL
    SELECT a.months_ahead + 1, a.from_state, b.to_state, sum(a.p * b.p)
    FROM powers a JOIN step b ON b.from_state = a.to_state
    WHERE a.months_ahead < 24
    GROUP BY ALL
)
SELECT * FROM powers
