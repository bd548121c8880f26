-- needs: clean_readings
WITH scaler AS (
    SELECT site_id, 'down' AS feature, min(down) AS center, max(down) - min(down) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'up' AS feature, min(up) AS center, max(up) - min(up) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rnti_count' AS feature, min(rnti_count) AS center, max(rnti_count) - min(rnti_count) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'mcs_down' AS feature, min(mcs_down) AS center, max(mcs_down) - min(mcs_down) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'mcs_down_var' AS feature, min(mcs_down_var) AS center, max(mcs_down_var) - min(mcs_down_var) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'mcs_up' AS feature, min(mcs_up) AS center, max(mcs_up) - min(mcs_up) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'mcs_up_var' AS feature, min(mcs_up_var) AS center, max(mcs_up_var) - min(mcs_up_var) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rb_down' AS feature, min(rb_down) AS center, max(rb_down) - min(rb_down) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rb_down_var' AS feature, min(rb_down_var) AS center, max(rb_down_var) - min(rb_down_var) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rb_up' AS feature, min(rb_up) AS center, max(rb_up) - min(rb_up) AS scale FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rb_up_var' AS feature, min(rb_up_var) AS center, max(rb_up_var) - min(rb_up_var) AS scale FROM clean_readings GROUP BY site_id
),
fitted AS (
    SELECT site_id, feature, center, CASE WHEN scale IS NULL OR scale = 0 THEN 1.0 ELSE scale END AS scale
    FROM scaler
    WHERE center IS NOT NULL
)
SELECT
    f.batch_id, f.site_id, f.feature, f.ts AT TIME ZONE 'UTC' AS ts, f.step,
    CASE WHEN s.scale IS NULL THEN f.yhat ELSE f.yhat * s.scale + s.center END AS yhat,
    CASE WHEN s.scale IS NULL THEN f.yhat_lower ELSE f.yhat_lower * s.scale + s.center END AS yhat_lower,
    CASE WHEN s.scale IS NULL THEN f.yhat_upper ELSE f.yhat_upper * s.scale + s.center END AS yhat_upper
FROM stored_forecasts f
LEFT JOIN fitted s ON s.site_id = f.site_id AND s.feature = f.feature
