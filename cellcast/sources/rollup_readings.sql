SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AS ts, site_id, district, down, up, rnti_count, mcs_down, mcs_down_var, mcs_up, mcs_up_var, rb_down, rb_down_var, rb_up, rb_up_var, count(*) AS count
FROM cell_readings
GROUP BY date_trunc('minute', ts AT TIME ZONE 'UTC'), site_id, district, down, up, rnti_count, mcs_down, mcs_down_var, mcs_up, mcs_up_var, rb_down, rb_down_var, rb_up, rb_up_var
