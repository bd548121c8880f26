SELECT DISTINCT batch_id, run_id, site_id, feature, ts AT TIME ZONE 'UTC' AS ts, step, yhat, yhat_lower, yhat_upper,
    issued_at AT TIME ZONE 'UTC' AS issued_at
FROM stored_forecasts
