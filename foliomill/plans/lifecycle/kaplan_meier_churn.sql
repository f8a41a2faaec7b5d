-- Survival curves per entry archetype and for everyone.
-- uses: churn_durations
WITH counts AS (
    SELECT coalesce(entry_archetype, 'all') AS stratum, duration_months,
           (sum(count(*)) OVER (PARTITION BY entry_archetype ORDER BY duration_months DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (churned) AS churns, count(*) FILTER (NOT churned) AS censored
    FROM churn_durations
    GROUP BY duration_months, ROLLUP (entry_archetype)
)
SELECT *, product(1 - churns / at_risk) OVER curve AS survival,
       nullif(survival, 0) * sqrt(sum(churns / nullif(at_risk * (at_risk - churns), 0)) OVER curve)
           AS std_error
FROM counts
WINDOW curve AS (PARTITION BY stratum ORDER BY duration_months)
