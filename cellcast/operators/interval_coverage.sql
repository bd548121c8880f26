-- needs: clean_readings
WITH actuals AS (
    UNPIVOT (SELECT site_id, ts, down, up, rnti_count, mcs_down, mcs_down_var, mcs_up, mcs_up_var, rb_down, rb_down_var, rb_up, rb_up_var FROM clean_readings)
    ON COLUMNS(* EXCLUDE (site_id, ts)) INTO NAME feature VALUE actual
),
pairs AS (
    SELECT f.run_id, f.feature, f.yhat_lower AS low, f.yhat_upper AS high, a.actual
    FROM (SELECT DISTINCT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM stored_forecasts) f
    JOIN actuals a ON a.site_id = f.site_id AND a.ts = f.ts AND a.feature = f.feature
    WHERE NOT isnan(f.yhat_lower) AND NOT isnan(f.yhat_upper) AND NOT isnan(a.actual)
)
SELECT run_id, feature, count(*) AS n, avg(CASE WHEN actual BETWEEN low AND high THEN 1.0 ELSE 0.0 END) AS coverage,
    avg(CASE WHEN actual < low THEN 1.0 ELSE 0.0 END) AS below, avg(CASE WHEN actual > high THEN 1.0 ELSE 0.0 END) AS above,
    avg(high - low) AS mean_width
FROM pairs
GROUP BY run_id, feature
