-- Count, mean, spread, extremes and quartiles of each feature.
-- uses: feature_values
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM feature_values
GROUP BY feature
