-- The monthly risk features of each account.
-- uses: month_end_risk
SELECT entity AS user_id, month, sharpe_ratio, sortino_ratio, max_drawdown, portfolio_beta
FROM month_end_risk WHERE kind = 'account'
