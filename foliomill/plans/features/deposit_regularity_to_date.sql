-- The number and regularity of each user's deposits up to each month.
-- uses: portfolio_features, deposit_intervals
SELECT m.user_id, m.month, count(d.date) AS n_deposits,
       CASE WHEN n_deposits >= 3 THEN stddev_pop(d.gap_rows) END AS regularity_to_date
FROM portfolio_features m
LEFT JOIN deposit_intervals d ON d.user_id = m.user_id AND d.date <= last_day(m.month)
GROUP BY m.user_id, m.month
