-- Population stability of each predictor in each month from July 2023, against all before.
-- uses: feature_values
WITH cells AS (
    SELECT feature, month, round(value, 9) AS value, month >= DATE '2023-07-01' AS recent
    FROM feature_values WHERE feature <> 'deposit_regularity'
), deciles AS (
    SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM cells WHERE NOT recent AND value IS NOT NULL GROUP BY feature
), binned AS (
    SELECT *, if(value IS NULL, -1, len([e FOR e IN edges IF value > e])) AS bin
    FROM cells JOIN deciles USING (feature)
), baseline AS (
    SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM binned WHERE NOT recent GROUP BY feature, bin
), grid AS (
    SELECT feature, month, count(*) AS n, unnest(range(-1, 10)) AS bin
    FROM binned WHERE recent GROUP BY feature, month
), shares AS (
    SELECT feature, month, n, greatest(count(recent) / n, 1e-4) AS p, greatest(share, 1e-4) AS q
    FROM grid LEFT JOIN binned USING (feature, month, bin) LEFT JOIN baseline USING (feature, bin)
    GROUP BY feature, month, n, bin, share
)
SELECT feature, month, n, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
