-- Monthly users, assets and fees per archetype and in all.
-- uses: portfolio_features, current_states
WITH accounts AS (
    SELECT month, coalesce(archetype, 'unlabelled') AS label, avg_aum,
           count(*) OVER (PARTITION BY month) AS all_users,
           sum(avg_aum) OVER (PARTITION BY month) AS all_aum
    FROM portfolio_features LEFT JOIN current_states USING (user_id, month)
)
SELECT month, coalesce(label, 'all') AS archetype, count(*) AS users, sum(avg_aum) AS total_aum,
       total_aum * 0.0025 / 12 AS fee_revenue, users / max(all_users) AS user_share,
       total_aum / nullif(max(all_aum), 0) AS aum_share
FROM accounts
GROUP BY month, ROLLUP (label)
