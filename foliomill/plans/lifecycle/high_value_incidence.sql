-- Cumulative incidence of becoming high-value and of churning first.
-- uses: current_states
WITH users AS (
    SELECT arg_min(archetype, month) AS entry_archetype,
           arg_min(archetype, month) FILTER (archetype IN ('high_value', 'churned')) AS outcome,
           min(month) FILTER (archetype IN ('high_value', 'churned')) AS decided,
           date_diff('month', min(month), coalesce(decided, max(month)))::INTEGER AS duration_months
    FROM current_states
    GROUP BY user_id
    HAVING entry_archetype IN ('casual', 'active')
), counts AS (
    SELECT entry_archetype, duration_months,
           (sum(count(*)) OVER (PARTITION BY entry_archetype ORDER BY duration_months DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (outcome = 'high_value') AS upgrades,
           count(*) FILTER (outcome = 'churned') AS churns
    FROM users GROUP BY entry_archetype, duration_months
), remaining AS (
    SELECT *, coalesce(product(1 - (upgrades + churns) / at_risk) OVER (
        PARTITION BY entry_archetype ORDER BY duration_months
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS undecided
    FROM counts
)
SELECT * EXCLUDE (undecided),
       sum(undecided * upgrades / at_risk) OVER curve AS upgrade_incidence,
       sum(undecided * churns / at_risk) OVER curve AS churn_incidence
FROM remaining
WINDOW curve AS (PARTITION BY entry_archetype ORDER BY duration_months)
