-- Each account's rolling metrics on its latest trading day.
-- uses: daily_risk
SELECT entity AS user_id, date, sharpe_ratio, sortino_ratio, portfolio_beta
FROM daily_risk
WHERE kind = 'account'
QUALIFY date = max(date) OVER (PARTITION BY entity)
