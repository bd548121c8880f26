-- needs: complete_long
WITH stats AS (
    SELECT site_id, feature, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
    FROM complete_long GROUP BY site_id, feature HAVING count(*) >= 2
),
grid AS (
    SELECT s.*, s.s * power(s.n, -0.2) AS h, k, s.lo + k * (s.hi - s.lo) / 199.0 AS x
    FROM stats s, range(0, 200) g(k)
)
SELECT g.site_id, g.feature, CAST(g.k AS INTEGER) AS k, g.x,
    CASE WHEN g.h > 0 THEN sum(exp(-0.5 * power((g.x - c.value) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) END AS density
FROM grid g JOIN complete_long c USING (site_id, feature)
GROUP BY g.site_id, g.feature, g.k, g.x, g.h, g.n
