-- Volume, invalid rows and late rows per UTC day of arrival.
-- uses: rule_outcomes
WITH arrivals AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
           received_date - date AS delay, list_contains(map_values(outcomes), true) AS invalid
    FROM rule_outcomes WHERE table_name = 'portfolio_snapshots'
)
SELECT received_date, count(*) AS n_rows, count(*) FILTER (invalid) AS n_invalid,
       count(*) FILTER (delay > 1) AS n_late, max(delay)::INTEGER AS max_delay_days
FROM arrivals
GROUP BY received_date
