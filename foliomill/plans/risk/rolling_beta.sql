-- Beta of each account on each trading day.
-- uses: daily_risk
SELECT entity AS user_id, date, beta_returns AS n_returns, portfolio_beta
FROM daily_risk WHERE kind = 'account'
