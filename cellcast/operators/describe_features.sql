-- needs: complete_long
WITH base AS (
    SELECT site_id, feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, var_samp(value) AS variance,
        quantile_cont(value, 0.5) AS median, min(value) AS min, max(value) AS max,
        count(*) FILTER (WHERE value < 0) AS neg, count(*) FILTER (WHERE value = 0) AS zero,
        avg(ln(value)) FILTER (WHERE value > 0) AS lnmean
    FROM complete_long GROUP BY site_id, feature
),
moments AS (
    SELECT c.site_id, c.feature, avg(power(c.value - b.mean, 2)) AS m2, avg(power(c.value - b.mean, 3)) AS m3,
        avg(power(c.value - b.mean, 4)) AS m4
    FROM complete_long c JOIN base b USING (site_id, feature) GROUP BY c.site_id, c.feature
),
modes AS (
    SELECT site_id, feature, value AS mode FROM (
        SELECT site_id, feature, value, count(*) AS c FROM complete_long GROUP BY site_id, feature, value
    ) QUALIFY row_number() OVER (PARTITION BY site_id, feature ORDER BY c DESC, value) = 1
)
SELECT b.site_id, b.feature, b.n, b.mean, b.std, b.variance, b.median, o.mode, b.min, b.max,
    CASE WHEN b.neg > 0 THEN NULL WHEN b.zero > 0 THEN 0.0 ELSE exp(b.lnmean) END AS geo_mean,
    CASE WHEN b.n >= 3 AND m.m2 > 0 THEN (m.m3 / power(m.m2, 1.5)) * sqrt(b.n * (b.n - 1.0)) / (b.n - 2.0) END AS skewness,
    CASE WHEN b.n >= 4 AND m.m2 > 0 THEN ((b.n + 1.0) * (m.m4 / (m.m2 * m.m2) - 3.0) + 6.0) * (b.n - 1.0) / ((b.n - 2.0) * (b.n - 3.0)) END AS kurtosis
FROM base b JOIN moments m USING (site_id, feature) JOIN modes o USING (site_id, feature)
