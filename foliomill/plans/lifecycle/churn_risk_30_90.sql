-- Each remaining user's chance of churning within one and three months.
-- uses: kaplan_meier_churn
WITH strata AS (
    SELECT entry_archetype, max(duration_months) AS longest,
           coalesce(count(*) FILTER (churned) / nullif(sum(duration_months), 0), 0) AS late_hazard
    FROM churn_durations GROUP BY entry_archetype
), ahead AS (
    SELECT *, unnest([1, 2, 3]) AS step FROM churn_durations WHERE NOT churned
), hazards AS (
    SELECT a.*, if(a.duration_months + step > longest, late_hazard, coalesce(churns / at_risk, 0))
                    AS hazard
    FROM ahead a
    JOIN strata USING (entry_archetype)
    LEFT JOIN kaplan_meier_churn k
      ON k.stratum = a.entry_archetype AND k.duration_months = a.duration_months + step
)
SELECT user_id, entry_archetype, duration_months,
       max(hazard) FILTER (step = 1) AS risk_30, 1 - product(1 - hazard) AS risk_90
FROM hazards
GROUP BY ALL
