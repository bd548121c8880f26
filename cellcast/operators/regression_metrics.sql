-- needs: align_forecast
WITH pairs AS (
    SELECT *, yhat - actual AS err FROM (
        SELECT * REPLACE (CASE WHEN (lower(CAST(yhat AS VARCHAR)) LIKE '%nan') THEN NULL ELSE yhat END AS yhat) FROM align_forecast
    ) WHERE actual IS NOT NULL AND yhat IS NOT NULL
),
per_feature AS (
    SELECT run_id, feature, count(*) AS n, avg(err * err) AS mse_f, avg(abs(err)) AS mae_f,
        sum(err * err) AS sse, var_pop(actual) * count(*) AS sst, avg(actual) AS mean_actual
    FROM pairs GROUP BY run_id, feature
)
SELECT run_id, sum(n) AS n_pairs, avg(mse_f) AS mse, avg(mae_f) AS mae, sqrt(avg(mse_f)) AS rmse,
    avg(CASE WHEN sst <> 0 THEN 1 - sse / sst END) AS r2,
    avg(CASE WHEN mean_actual <> 0 THEN sqrt(mse_f) / mean_actual END) AS nrmse
FROM per_feature GROUP BY run_id
