-- Reaction score, drawdown and growth by their usual definitions.
-- uses: account_days
WITH days AS (
    SELECT *, max(aum) OVER (PARTITION BY user_id, month ORDER BY date) AS peak FROM account_days
), months AS (
    SELECT user_id, month,
           CASE WHEN count(DISTINCT daily_return) FILTER (next_trades IS NOT NULL) > 1
                 AND count(DISTINCT next_trades) FILTER (daily_return IS NOT NULL) > 1
                THEN corr(daily_return, next_trades) END AS drs_pearson,
           max((peak - aum) / greatest(peak, 1)) AS path_drawdown,
           arg_max(aum, date) AS closing
    FROM days
    GROUP BY user_id, month
)
SELECT m.* EXCLUDE (closing),
       CASE WHEN p.closing IS NOT NULL
            THEN least(greatest((m.closing - p.closing) / greatest(p.closing, 1), -1), 10)
       END AS growth_vs_prior_month
FROM months m
LEFT JOIN months p ON p.user_id = m.user_id AND p.month = m.month - INTERVAL 1 MONTH
