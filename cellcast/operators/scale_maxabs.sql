-- needs: clean_readings
WITH stats AS (
    SELECT
        site_id,
        0.0 AS c_down,
        max(abs(down)) AS s_down,
        0.0 AS c_up,
        max(abs(up)) AS s_up,
        0.0 AS c_rnti_count,
        max(abs(rnti_count)) AS s_rnti_count,
        0.0 AS c_mcs_down,
        max(abs(mcs_down)) AS s_mcs_down,
        0.0 AS c_mcs_down_var,
        max(abs(mcs_down_var)) AS s_mcs_down_var,
        0.0 AS c_mcs_up,
        max(abs(mcs_up)) AS s_mcs_up,
        0.0 AS c_mcs_up_var,
        max(abs(mcs_up_var)) AS s_mcs_up_var,
        0.0 AS c_rb_down,
        max(abs(rb_down)) AS s_rb_down,
        0.0 AS c_rb_down_var,
        max(abs(rb_down_var)) AS s_rb_down_var,
        0.0 AS c_rb_up,
        max(abs(rb_up)) AS s_rb_up,
        0.0 AS c_rb_up_var,
        max(abs(rb_up_var)) AS s_rb_up_var
    FROM clean_readings
    GROUP BY site_id
)
SELECT
    r.site_id,
    r.ts,
    (r.down - s.c_down) / CASE WHEN s.s_down IS NULL OR s.s_down = 0 THEN 1.0 ELSE s.s_down END AS down,
    (r.up - s.c_up) / CASE WHEN s.s_up IS NULL OR s.s_up = 0 THEN 1.0 ELSE s.s_up END AS up,
    (r.rnti_count - s.c_rnti_count) / CASE WHEN s.s_rnti_count IS NULL OR s.s_rnti_count = 0 THEN 1.0 ELSE s.s_rnti_count END AS rnti_count,
    (r.mcs_down - s.c_mcs_down) / CASE WHEN s.s_mcs_down IS NULL OR s.s_mcs_down = 0 THEN 1.0 ELSE s.s_mcs_down END AS mcs_down,
    (r.mcs_down_var - s.c_mcs_down_var) / CASE WHEN s.s_mcs_down_var IS NULL OR s.s_mcs_down_var = 0 THEN 1.0 ELSE s.s_mcs_down_var END AS mcs_down_var,
    (r.mcs_up - s.c_mcs_up) / CASE WHEN s.s_mcs_up IS NULL OR s.s_mcs_up = 0 THEN 1.0 ELSE s.s_mcs_up END AS mcs_up,
    (r.mcs_up_var - s.c_mcs_up_var) / CASE WHEN s.s_mcs_up_var IS NULL OR s.s_mcs_up_var = 0 THEN 1.0 ELSE s.s_mcs_up_var END AS mcs_up_var,
    (r.rb_down - s.c_rb_down) / CASE WHEN s.s_rb_down IS NULL OR s.s_rb_down = 0 THEN 1.0 ELSE s.s_rb_down END AS rb_down,
    (r.rb_down_var - s.c_rb_down_var) / CASE WHEN s.s_rb_down_var IS NULL OR s.s_rb_down_var = 0 THEN 1.0 ELSE s.s_rb_down_var END AS rb_down_var,
    (r.rb_up - s.c_rb_up) / CASE WHEN s.s_rb_up IS NULL OR s.s_rb_up = 0 THEN 1.0 ELSE s.s_rb_up END AS rb_up,
    (r.rb_up_var - s.c_rb_up_var) / CASE WHEN s.s_rb_up_var IS NULL OR s.s_rb_up_var = 0 THEN 1.0 ELSE s.s_rb_up_var END AS rb_up_var
FROM clean_readings r
JOIN stats s USING (site_id)
