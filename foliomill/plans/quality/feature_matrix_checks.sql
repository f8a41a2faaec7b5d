-- The rows of the feature table that break each column's rule.
-- uses: feature_matrix
WITH checks AS (
    SELECT unnest(map_entries(MAP {
        'hhi': hhi BETWEEN 0 AND 1,
        'cash_drag': cash_drag BETWEEN 0 AND 1,
        'weekend_trade_ratio': weekend_trade_ratio BETWEEN 0 AND 1,
        'max_drawdown': max_drawdown BETWEEN 0 AND 1,
        'enp': enp >= 1,
        'turnover_rate': turnover_rate >= 0,
        'trade_frequency': trade_frequency >= 0,
        'avg_aum': avg_aum > 0,
        'archetype': archetype IN ('casual', 'active', 'high_value', 'churned'),
        'initial_archetype': initial_archetype IN ('casual', 'active', 'high_value', 'churned'),
        'drs': coalesce(drs, 0) BETWEEN -1 AND 1,
        'deposit_regularity': coalesce(deposit_regularity, 0) >= 0,
        'portfolio_beta': coalesce(portfolio_beta, 0) BETWEEN -5 AND 5
    })) AS outcome
    FROM feature_matrix
)
SELECT outcome.key AS column_name, count(*) AS n_rows,
       count(*) FILTER (outcome.value IS NOT TRUE) AS violations, violations = 0 AS passed
FROM checks
GROUP BY column_name
