-- Sharpe and Sortino ratios of each account on each trading day.
-- uses: daily_risk
SELECT entity AS user_id, date, ratio_returns AS n_returns, sharpe_ratio, sortino_ratio
FROM daily_risk WHERE kind = 'account'
