-- The correlation of each two features.
-- uses: feature_values
WITH paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM feature_values a JOIN feature_values b USING (user_id, month)
    WHERE a.feature < b.feature
)
SELECT feature_a, feature_b, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired
GROUP BY feature_a, feature_b
