-- The discounted fees of the 12 and 24 months from each month on, where they are known.
-- uses: portfolio_features
WITH fees AS (
    SELECT user_id, a.month, date_diff('month', a.month, b.month) + 1 AS m,
           b.avg_aum * 0.0025 / 12 / 1.005 ^ m AS fee
    FROM portfolio_features a JOIN portfolio_features b USING (user_id)
    WHERE b.month >= a.month
)
SELECT user_id, month,
       CASE WHEN month <= DATE '2023-01-01' THEN sum(fee) FILTER (m <= 12) END AS actual_12,
       CASE WHEN month <= DATE '2022-01-01' THEN sum(fee) FILTER (m <= 24) END AS actual_24
FROM fees
GROUP BY user_id, month
