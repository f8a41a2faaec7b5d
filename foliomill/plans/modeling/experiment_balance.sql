-- Standardised differences of the predictors between each treatment and the control.
-- uses: measured_assignments, feature_values
WITH arms AS (
    SELECT intervention_type, feature, count(*) AS n, avg(value) AS mean,
           if(min(value) < max(value), var_samp(value), 0) AS variance
    FROM measured_assignments JOIN feature_values USING (user_id, month)
    WHERE value IS NOT NULL AND feature <> 'deposit_regularity'
    GROUP BY intervention_type, feature
)
SELECT t.intervention_type, t.feature, t.n AS n_treated, coalesce(c.n, 0) AS n_control,
       (t.mean - c.mean) / nullif(sqrt((t.variance + c.variance) / 2), 0) AS standardized_difference
FROM arms t LEFT JOIN arms c ON c.feature = t.feature AND c.intervention_type = 'control'
WHERE t.intervention_type <> 'control'
