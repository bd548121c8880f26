-- needs: clean_readings
WITH presence AS (
    SELECT site_id,
        count(down) > 0 AS has_down,
        count(up) > 0 AS has_up,
        count(rnti_count) > 0 AS has_rnti_count,
        count(mcs_down) > 0 AS has_mcs_down,
        count(mcs_down_var) > 0 AS has_mcs_down_var,
        count(mcs_up) > 0 AS has_mcs_up,
        count(mcs_up_var) > 0 AS has_mcs_up_var,
        count(rb_down) > 0 AS has_rb_down,
        count(rb_down_var) > 0 AS has_rb_down_var,
        count(rb_up) > 0 AS has_rb_up,
        count(rb_up_var) > 0 AS has_rb_up_var
    FROM clean_readings GROUP BY site_id
),
complete AS (
    SELECT r.*, p.has_down, p.has_up, p.has_rnti_count, p.has_mcs_down, p.has_mcs_down_var, p.has_mcs_up, p.has_mcs_up_var, p.has_rb_down, p.has_rb_down_var, p.has_rb_up, p.has_rb_up_var
    FROM clean_readings r JOIN presence p USING (site_id)
    WHERE (NOT p.has_down OR r.down IS NOT NULL) AND (NOT p.has_up OR r.up IS NOT NULL) AND (NOT p.has_rnti_count OR r.rnti_count IS NOT NULL) AND (NOT p.has_mcs_down OR r.mcs_down IS NOT NULL) AND (NOT p.has_mcs_down_var OR r.mcs_down_var IS NOT NULL) AND (NOT p.has_mcs_up OR r.mcs_up IS NOT NULL) AND (NOT p.has_mcs_up_var OR r.mcs_up_var IS NOT NULL) AND (NOT p.has_rb_down OR r.rb_down IS NOT NULL) AND (NOT p.has_rb_down_var OR r.rb_down_var IS NOT NULL) AND (NOT p.has_rb_up OR r.rb_up IS NOT NULL) AND (NOT p.has_rb_up_var OR r.rb_up_var IS NOT NULL)
)
SELECT site_id, ts, 'down' AS feature, down AS value FROM complete WHERE has_down
    UNION ALL
    SELECT site_id, ts, 'up' AS feature, up AS value FROM complete WHERE has_up
    UNION ALL
    SELECT site_id, ts, 'rnti_count' AS feature, rnti_count AS value FROM complete WHERE has_rnti_count
    UNION ALL
    SELECT site_id, ts, 'mcs_down' AS feature, mcs_down AS value FROM complete WHERE has_mcs_down
    UNION ALL
    SELECT site_id, ts, 'mcs_down_var' AS feature, mcs_down_var AS value FROM complete WHERE has_mcs_down_var
    UNION ALL
    SELECT site_id, ts, 'mcs_up' AS feature, mcs_up AS value FROM complete WHERE has_mcs_up
    UNION ALL
    SELECT site_id, ts, 'mcs_up_var' AS feature, mcs_up_var AS value FROM complete WHERE has_mcs_up_var
    UNION ALL
    SELECT site_id, ts, 'rb_down' AS feature, rb_down AS value FROM complete WHERE has_rb_down
    UNION ALL
    SELECT site_id, ts, 'rb_down_var' AS feature, rb_down_var AS value FROM complete WHERE has_rb_down_var
    UNION ALL
    SELECT site_id, ts, 'rb_up' AS feature, rb_up AS value FROM complete WHERE has_rb_up
    UNION ALL
    SELECT site_id, ts, 'rb_up_var' AS feature, rb_up_var AS value FROM complete WHERE has_rb_up_var
