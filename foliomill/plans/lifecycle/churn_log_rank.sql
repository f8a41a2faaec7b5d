-- The log-rank test between each two entry archetypes.
-- uses: churn_durations
WITH strata AS (
    SELECT DISTINCT entry_archetype AS name FROM churn_durations
), exposure AS (
    SELECT a.name AS archetype_a, b.name AS archetype_b, u.*,
           unnest(generate_series(0, duration_months)) AS t
    FROM strata a
    JOIN strata b ON a.name < b.name
    JOIN churn_durations u ON entry_archetype IN (a.name, b.name)
), risk_sets AS (
    SELECT archetype_a, archetype_b, count(*) AS n,
           avg((entry_archetype = archetype_a)::INTEGER) AS p,
           count(*) FILTER (churned AND duration_months = t) AS d,
           count(*) FILTER (churned AND duration_months = t AND entry_archetype = archetype_a) AS a
    FROM exposure GROUP BY archetype_a, archetype_b, t
)
SELECT archetype_a, archetype_b, sum(a)::BIGINT AS observed_a, sum(d * p) AS expected_a,
       sum(if(n = 1, 0, d * p * (1 - p) * (n - d) / (n - 1))) AS variance,
       (observed_a - expected_a) ^ 2 / nullif(variance, 0) AS chi_square
FROM risk_sets
GROUP BY archetype_a, archetype_b
