-- Each treatment's mean outcome less the control's, per archetype and in all.
-- uses: measured_assignments, current_states
WITH labelled AS (
    SELECT intervention_type, outcome, coalesce(archetype, 'unlabelled') AS label
    FROM measured_assignments LEFT JOIN current_states USING (user_id, month)
), arms AS (
    SELECT intervention_type, coalesce(label, 'all') AS archetype,
           count(*) AS n, avg(outcome) AS mean, var_samp(outcome) AS variance
    FROM labelled GROUP BY intervention_type, ROLLUP (label)
)
SELECT t.intervention_type, t.archetype, t.n AS n_treated, coalesce(c.n, 0) AS n_control,
       t.mean - c.mean AS effect, sqrt(t.variance / t.n + c.variance / c.n) AS std_error
FROM arms t LEFT JOIN arms c ON c.archetype = t.archetype AND c.intervention_type = 'control'
WHERE t.intervention_type <> 'control'
