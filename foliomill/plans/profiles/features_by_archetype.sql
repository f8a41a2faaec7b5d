-- Each feature's mean per archetype, against its overall mean and deviation.
-- uses: feature_values
WITH known AS (
    SELECT * FROM feature_values WHERE archetype IS NOT NULL AND value IS NOT NULL
), overall AS (
    SELECT feature, avg(value) AS centre, stddev_samp(value) AS spread
    FROM known GROUP BY feature HAVING min(value) < max(value)
)
SELECT feature, archetype, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       (avg(value) - centre) / spread AS separation
FROM known LEFT JOIN overall USING (feature)
GROUP BY feature, archetype, centre, spread
