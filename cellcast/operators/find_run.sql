WITH done AS (SELECT * FROM model_runs WHERE status = 'FINISHED'),
recent AS (
    SELECT experiment, run_name, run_id AS recent_run_id FROM done
    QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY start_time DESC, run_id DESC) = 1
),
best AS (
    SELECT experiment, run_name, run_id AS best_run_id, test_rmse AS best_rmse FROM done WHERE test_rmse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY test_rmse ASC, start_time DESC, run_id DESC) = 1
)
SELECT r.experiment, r.run_name, r.recent_run_id, b.best_run_id, b.best_rmse
FROM recent r LEFT JOIN best b ON r.experiment IS NOT DISTINCT FROM b.experiment AND r.run_name IS NOT DISTINCT FROM b.run_name
