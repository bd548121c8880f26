-- needs: clean_readings
WITH daily AS (
    SELECT site_id, CAST(ts AS DATE) AS day, avg(down) AS y
    FROM clean_readings
    WHERE down IS NOT NULL
    GROUP BY 1, 2
),
numbered AS (
    SELECT
        *,
        CAST(day - min(day) OVER (PARTITION BY site_id) AS DOUBLE) AS t,
        row_number() OVER (PARTITION BY site_id ORDER BY day) AS pos,
        count(*) OVER (PARTITION BY site_id) AS n,
        lag(y) OVER (PARTITION BY site_id ORDER BY day) AS prev_y,
        lag(day) OVER (PARTITION BY site_id ORDER BY day) AS prev_day
    FROM daily
),
cut AS (
    SELECT
        *,
        CASE
            WHEN floor(n * 0.8) <= 1 OR floor(n * 0.8) >= n THEN greatest(2, floor(n * 0.8))
            ELSE floor(n * 0.8)
        END AS cut
    FROM numbered
),
train AS (SELECT * FROM cut WHERE pos <= cut),
test AS (SELECT *, pos - cut AS k FROM cut WHERE pos > cut),
trend AS (
    SELECT site_id, regr_intercept(y, t) AS a, regr_slope(y, t) AS b
    FROM train
    GROUP BY site_id
    HAVING count(*) >= 2 AND var_pop(t) > 0
),
ar AS (
    SELECT site_id, regr_intercept(y, prev_y) AS c, regr_slope(y, prev_y) AS phi
    FROM train
    WHERE day - prev_day = 1
    GROUP BY site_id
    HAVING count(*) >= 2 AND var_pop(prev_y) > 0
),
last_train AS (
    SELECT site_id, arg_max(y, pos) AS y_last, count(*) AS n_train
    FROM train
    GROUP BY site_id
),
ar_path AS (
    WITH RECURSIVE steps(site_id, k, f) AS (
        SELECT l.site_id, 0, l.y_last FROM last_train l JOIN ar USING (site_id)
        UNION ALL
        SELECT s.site_id, s.k + 1, ar.c + ar.phi * s.f
        FROM steps s JOIN ar USING (site_id)
        WHERE s.k < (SELECT max(k) FROM test WHERE test.site_id = s.site_id)
    )
    SELECT * FROM steps
),
forecasts AS (
    SELECT te.site_id, 'trend' AS model, te.y, tr.a + tr.b * te.t AS f
    FROM test te JOIN trend tr USING (site_id)
    UNION ALL
    SELECT te.site_id, 'ar1' AS model, te.y, p.f
    FROM test te JOIN ar_path p ON p.site_id = te.site_id AND p.k = te.k
),
metrics AS (
    SELECT
        f.site_id, model, l.n_train, count(*) AS n_test,
        avg((f.f - f.y) * (f.f - f.y)) AS mse,
        avg(abs(f.f - f.y)) AS mae
    FROM forecasts f JOIN last_train l USING (site_id)
    GROUP BY f.site_id, model, l.n_train
),
scored AS (
    SELECT *, sqrt(mse) AS rmse, 0.5 * sqrt(mse) + 0.3 * mae + 0.2 * mse AS score
    FROM metrics
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY score, CASE WHEN model = 'ar1' THEN 0 ELSE 1 END) AS rk
    FROM scored
)
SELECT
    site_id, model AS winner, CAST(n_train AS BIGINT) AS n_train, CAST(n_test AS BIGINT) AS n_test,
    rmse, mae, mse, score
FROM ranked
WHERE rk = 1
