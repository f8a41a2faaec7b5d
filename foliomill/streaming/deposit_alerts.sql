-- Each deposit-like jump beside the row before it.
-- uses: account_days
SELECT user_id, date, aum, previous_date, previous_aum FROM account_days WHERE is_deposit
