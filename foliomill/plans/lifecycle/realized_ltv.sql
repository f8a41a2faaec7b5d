-- The discounted fees from each user's first 12 and 24 months.
-- uses: portfolio_features
WITH fees AS (
    SELECT user_id, min(month) OVER (PARTITION BY user_id) AS first_month,
           date_diff('month', first_month, month) + 1 AS m,
           avg_aum * 0.0025 / 12 / 1.005 ^ m AS fee
    FROM portfolio_features
)
SELECT user_id, first_month,
       count(*) FILTER (m <= 12) AS months_12, sum(fee) FILTER (m <= 12) AS ltv_12,
       count(*) FILTER (m <= 24) AS months_24, sum(fee) FILTER (m <= 24) AS ltv_24
FROM fees
GROUP BY user_id, first_month
