-- Each user's expected discounted revenue under the Markov chain.
-- uses: markov_powers, portfolio_features
WITH labelled AS (
    SELECT user_id, month, archetype, avg_aum
    FROM portfolio_features JOIN current_states USING (user_id, month)
), latest AS (
    SELECT * FROM labelled QUALIFY month = max(month) OVER (PARTITION BY user_id)
), typical AS (
    SELECT archetype AS to_state, avg(avg_aum) AS assets FROM labelled GROUP BY archetype
), fees AS (
    SELECT latest.*, months_ahead,
           CASE WHEN to_state = 'churned' THEN 0
                WHEN to_state = archetype THEN avg_aum
                ELSE coalesce(assets, 0) END * p * 0.0025 / 12 / 1.005 ^ months_ahead AS fee
    FROM latest JOIN markov_powers ON from_state = archetype LEFT JOIN typical USING (to_state)
)
SELECT user_id, month, archetype, avg_aum,
       sum(fee) FILTER (months_ahead <= 12) AS ltv_12, sum(fee) AS ltv_24
FROM fees
GROUP BY ALL
