-- Each deposit-like jump and its distance from the one before.
-- uses: account_days
SELECT user_id, date,
       (row_number() OVER deposits)::INTEGER AS deposit_number,
       aum - previous_aum AS amount,
       (place - lag(place) OVER deposits)::INTEGER AS gap_rows,
       (date - lag(date) OVER deposits)::INTEGER AS gap_days
FROM account_days
WHERE is_deposit
WINDOW deposits AS (PARTITION BY user_id ORDER BY date)
