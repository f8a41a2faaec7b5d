-- The concordance index of four first-month features, by looking at every comparable pair.
-- uses: churn_durations, portfolio_features, behavioral_features
WITH names AS (
    SELECT unnest(['hhi', 'cash_drag', 'avg_aum', 'trade_frequency']) AS feature
), scores AS (
    SELECT duration_months, churned,
           unnest(['hhi', 'cash_drag', 'avg_aum', 'trade_frequency']) AS feature,
           round(unnest([hhi, cash_drag, avg_aum, trade_frequency]), 9) AS score
    FROM portfolio_features JOIN behavioral_features USING (user_id, month)
    JOIN churn_durations USING (user_id)
    WHERE month = entry_month
), comparisons AS (
    SELECT feature, (sign(a.score - b.score) + 1) / 2 AS credit
    FROM scores a JOIN scores b USING (feature)
    WHERE a.churned AND (b.duration_months > a.duration_months
                         OR (b.duration_months = a.duration_months AND NOT b.churned))
)
SELECT feature, count(credit) AS n_pairs, avg(credit) AS c_index
FROM names LEFT JOIN comparisons USING (feature)
GROUP BY feature
