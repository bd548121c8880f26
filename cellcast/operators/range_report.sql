-- needs: clean_readings
SELECT site_id, 'down' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(down) AS min, max(down) AS max, count(*) FILTER (WHERE down <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'up' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(up) AS min, max(up) AS max, count(*) FILTER (WHERE up <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rnti_count' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(rnti_count) AS min, max(rnti_count) AS max, count(*) FILTER (WHERE rnti_count <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'mcs_down' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(mcs_down) AS min, max(mcs_down) AS max, count(*) FILTER (WHERE mcs_down <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'mcs_down_var' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(mcs_down_var) AS min, max(mcs_down_var) AS max, count(*) FILTER (WHERE mcs_down_var <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'mcs_up' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(mcs_up) AS min, max(mcs_up) AS max, count(*) FILTER (WHERE mcs_up <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'mcs_up_var' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(mcs_up_var) AS min, max(mcs_up_var) AS max, count(*) FILTER (WHERE mcs_up_var <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rb_down' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(rb_down) AS min, max(rb_down) AS max, count(*) FILTER (WHERE rb_down <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rb_down_var' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(rb_down_var) AS min, max(rb_down_var) AS max, count(*) FILTER (WHERE rb_down_var <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rb_up' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(rb_up) AS min, max(rb_up) AS max, count(*) FILTER (WHERE rb_up <= 0) AS non_positive FROM clean_readings GROUP BY site_id
    UNION ALL
    SELECT site_id, 'rb_up_var' AS feature, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, min(rb_up_var) AS min, max(rb_up_var) AS max, count(*) FILTER (WHERE rb_up_var <= 0) AS non_positive FROM clean_readings GROUP BY site_id
