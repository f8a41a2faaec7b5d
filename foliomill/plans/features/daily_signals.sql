-- The daily signals of each account.
-- uses: account_days
SELECT user_id, date, daily_return, is_deposit, next_trades, weekend_trades, daily_hhi
FROM account_days
