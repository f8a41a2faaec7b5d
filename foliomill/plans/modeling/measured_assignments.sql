-- Each complete assignment once, with the calendar month before it.
SELECT DISTINCT intervention_id, user_id, intervention_type, outcome,
       (date_trunc('month', make_timestamp(epoch_us(assigned_at))) - INTERVAL 1 MONTH)::DATE
           AS month
FROM interventions
WHERE user_id IS NOT NULL AND intervention_type IS NOT NULL AND assigned_at IS NOT NULL
  AND isfinite(outcome)
