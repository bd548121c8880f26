-- needs: clean_readings
SELECT site_id, ts, down, up, rnti_count, mcs_down, mcs_down_var, mcs_up, mcs_up_var, rb_down, rb_down_var, rb_up, rb_up_var
FROM clean_readings
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY ts) <= 100
