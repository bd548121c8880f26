-- needs: clean_readings
WITH kept AS (
    SELECT * FROM clean_readings
    WHERE CAST(down IS NOT NULL AS INTEGER) + CAST(up IS NOT NULL AS INTEGER) + CAST(rnti_count IS NOT NULL AS INTEGER) + CAST(mcs_down IS NOT NULL AS INTEGER) + CAST(mcs_down_var IS NOT NULL AS INTEGER) + CAST(mcs_up IS NOT NULL AS INTEGER) + CAST(mcs_up_var IS NOT NULL AS INTEGER) + CAST(rb_down IS NOT NULL AS INTEGER) + CAST(rb_down_var IS NOT NULL AS INTEGER) + CAST(rb_up IS NOT NULL AS INTEGER) + CAST(rb_up_var IS NOT NULL AS INTEGER) >= 8
),
long AS (
    SELECT site_id, ts, 'down' AS feature, down AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'up' AS feature, up AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'rnti_count' AS feature, rnti_count AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'mcs_down' AS feature, mcs_down AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'mcs_down_var' AS feature, mcs_down_var AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'mcs_up' AS feature, mcs_up AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'mcs_up_var' AS feature, mcs_up_var AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'rb_down' AS feature, rb_down AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'rb_down_var' AS feature, rb_down_var AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'rb_up' AS feature, rb_up AS value FROM kept
    UNION ALL
    SELECT site_id, ts, 'rb_up_var' AS feature, rb_up_var AS value FROM kept
),
live AS (
    SELECT site_id, feature FROM long GROUP BY site_id, feature HAVING count(value) > 0
)
SELECT l.site_id, l.ts, l.feature, l.value
FROM long l JOIN live USING (site_id, feature)
