-- All snapshots of the 50 least user ids.
-- uses: current_snapshots
SELECT * EXCLUDE (received_at)
FROM current_snapshots
QUALIFY dense_rank() OVER (ORDER BY user_id) <= 50
