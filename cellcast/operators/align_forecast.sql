-- needs: clean_readings, distinct_forecasts
SELECT f.batch_id, f.run_id, f.site_id, f.feature, f.ts, f.step, f.yhat, CASE f.feature WHEN 'down' THEN r.down WHEN 'up' THEN r.up WHEN 'rnti_count' THEN r.rnti_count WHEN 'mcs_down' THEN r.mcs_down WHEN 'mcs_down_var' THEN r.mcs_down_var WHEN 'mcs_up' THEN r.mcs_up WHEN 'mcs_up_var' THEN r.mcs_up_var WHEN 'rb_down' THEN r.rb_down WHEN 'rb_down_var' THEN r.rb_down_var WHEN 'rb_up' THEN r.rb_up WHEN 'rb_up_var' THEN r.rb_up_var END AS actual
FROM distinct_forecasts f JOIN clean_readings r ON r.site_id = f.site_id AND r.ts = f.ts
