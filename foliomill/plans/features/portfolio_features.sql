-- Monthly concentration, turnover, cash, growth and size.
-- uses: account_days
SELECT user_id, month,
       avg(daily_hhi) AS hhi,
       least(1 / greatest(hhi, 1e-6), 100) AS enp,
       least(sum(num_trades_today) / greatest(avg(aum), 1), 100) AS turnover_rate,
       avg(cash_pct) AS cash_drag,
       least(greatest(
           (arg_max(aum, date) - arg_min(aum, date)) / greatest(arg_min(aum, date), 1), -1
       ), 10) AS aum_growth_mom,
       avg(aum) AS avg_aum
FROM account_days
GROUP BY user_id, month
