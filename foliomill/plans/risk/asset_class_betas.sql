-- Slope and correlation of each account's returns on those of each asset class.
-- uses: trading_day_returns, asset_class_returns
SELECT user_id, asset_class, count(*) AS n_days,
       CASE WHEN count(DISTINCT class_return) > 1 THEN regr_slope(daily_return, class_return) END
           AS beta,
       CASE WHEN count(DISTINCT class_return) > 1 AND count(DISTINCT daily_return) > 1
            THEN corr(daily_return, class_return) END AS correlation
FROM trading_day_returns JOIN asset_class_returns USING (date)
WHERE daily_return IS NOT NULL
GROUP BY user_id, asset_class
HAVING count(*) >= 20
