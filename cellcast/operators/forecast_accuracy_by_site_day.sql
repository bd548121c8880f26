-- needs: align_forecast
SELECT site_id, CAST(ts AS DATE) AS day, feature, count(*) AS n, avg(abs(yhat - actual)) AS mae,
    sqrt(avg((yhat - actual) * (yhat - actual))) AS rmse, avg(yhat - actual) AS bias
FROM (SELECT * REPLACE (CASE WHEN (lower(CAST(yhat AS VARCHAR)) LIKE '%nan') THEN NULL ELSE yhat END AS yhat) FROM align_forecast)
WHERE actual IS NOT NULL AND yhat IS NOT NULL
GROUP BY 1, 2, 3
