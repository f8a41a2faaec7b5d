-- How far the snapshots are from a row for every user and day of 2022 and 2023.
-- uses: current_snapshots
WITH users AS (
    SELECT count(*) AS n,
           count(*) FILTER (year(date) IN (2022, 2023)) AS in_period,
           max(date) - min(date) + 1 - count(*) AS holes
    FROM current_snapshots
    GROUP BY user_id
)
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows,
       count(*) AS n_users,
       count(*) FILTER (in_period < 730) AS incomplete_users,
       count(*) FILTER (holes > 0) AS users_with_holes,
       coalesce(sum(holes), 0)::BIGINT AS missing_days
FROM users
