SELECT * REPLACE (
        coalesce(config_hash, 'default_cfg') AS config_hash,
        upper(trim(model_type)) AS model_type,
        start_time AT TIME ZONE 'UTC' AS start_time,
        end_time AT TIME ZONE 'UTC' AS end_time
    ),
    0.5 * test_rmse + 0.3 * test_mae + 0.2 * test_mse AS score
FROM model_runs
