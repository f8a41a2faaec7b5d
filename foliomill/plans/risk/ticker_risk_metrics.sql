-- The monthly risk features of each ticker.
-- uses: month_end_risk
SELECT entity AS ticker, month, sharpe_ratio, sortino_ratio, max_drawdown, portfolio_beta AS beta
FROM month_end_risk WHERE kind = 'ticker'
