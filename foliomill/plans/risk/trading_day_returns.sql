-- The returns of each account on each trading day.
-- uses: daily_risk
SELECT entity AS user_id, date, daily_return, excess_return, downside_return, benchmark_return
FROM daily_risk WHERE kind = 'account'
