-- needs: distinct_forecasts
SELECT batch_id, ts,
    max(yhat) FILTER (WHERE feature = 'down') AS down, max(yhat_lower) FILTER (WHERE feature = 'down') AS down_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'down') AS down_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'up') AS up, max(yhat_lower) FILTER (WHERE feature = 'up') AS up_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'up') AS up_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'rnti_count') AS rnti_count, max(yhat_lower) FILTER (WHERE feature = 'rnti_count') AS rnti_count_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'rnti_count') AS rnti_count_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'mcs_down') AS mcs_down, max(yhat_lower) FILTER (WHERE feature = 'mcs_down') AS mcs_down_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'mcs_down') AS mcs_down_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'mcs_down_var') AS mcs_down_var, max(yhat_lower) FILTER (WHERE feature = 'mcs_down_var') AS mcs_down_var_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'mcs_down_var') AS mcs_down_var_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'mcs_up') AS mcs_up, max(yhat_lower) FILTER (WHERE feature = 'mcs_up') AS mcs_up_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'mcs_up') AS mcs_up_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'mcs_up_var') AS mcs_up_var, max(yhat_lower) FILTER (WHERE feature = 'mcs_up_var') AS mcs_up_var_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'mcs_up_var') AS mcs_up_var_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'rb_down') AS rb_down, max(yhat_lower) FILTER (WHERE feature = 'rb_down') AS rb_down_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'rb_down') AS rb_down_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'rb_down_var') AS rb_down_var, max(yhat_lower) FILTER (WHERE feature = 'rb_down_var') AS rb_down_var_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'rb_down_var') AS rb_down_var_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'rb_up') AS rb_up, max(yhat_lower) FILTER (WHERE feature = 'rb_up') AS rb_up_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'rb_up') AS rb_up_yhat_upper,
    max(yhat) FILTER (WHERE feature = 'rb_up_var') AS rb_up_var, max(yhat_lower) FILTER (WHERE feature = 'rb_up_var') AS rb_up_var_yhat_lower, max(yhat_upper) FILTER (WHERE feature = 'rb_up_var') AS rb_up_var_yhat_upper
FROM distinct_forecasts GROUP BY batch_id, ts
