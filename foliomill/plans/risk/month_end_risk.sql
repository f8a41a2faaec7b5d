-- The last known rolling metrics and the range of each series in each month with a trading day.
-- uses: daily_risk
WITH metrics AS (
    SELECT kind, entity, date_trunc('month', date)::DATE AS month,
           arg_max(sharpe_ratio, date) FILTER (sharpe_ratio IS NOT NULL) AS sharpe_ratio,
           arg_max(sortino_ratio, date) FILTER (sortino_ratio IS NOT NULL) AS sortino_ratio,
           arg_max(portfolio_beta, date) FILTER (portfolio_beta IS NOT NULL) AS portfolio_beta
    FROM daily_risk GROUP BY ALL
), ranges AS (
    SELECT kind, entity, date_trunc('month', date)::DATE AS month,
           (max(value) - min(value)) / greatest(max(value), 1) AS max_drawdown
    FROM value_series GROUP BY ALL
)
SELECT * FROM metrics JOIN ranges USING (kind, entity, month)
