-- The portfolio features with the days they rest on.
-- uses: portfolio_features
SELECT *
FROM portfolio_features
JOIN (
    SELECT user_id, month, count(*) AS n_days, max(date) AS last_date FROM account_days GROUP BY ALL
) USING (user_id, month)
