-- Each month's change in assets, split into deposits and the rest.
-- uses: account_days
SELECT user_id, month,
       arg_min(coalesce(previous_aum, aum), date) AS opening_aum,
       arg_max(aum, date) AS closing_aum,
       count(*) FILTER (is_deposit) AS n_deposits,
       coalesce(sum(aum - previous_aum) FILTER (is_deposit), 0) AS deposit_growth,
       coalesce(sum(aum - previous_aum) FILTER (NOT is_deposit), 0) AS return_growth
FROM account_days
GROUP BY user_id, month
