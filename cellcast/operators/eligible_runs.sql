-- needs: normalized_runs
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, config_hash ORDER BY start_time DESC, run_id ASC) AS recency_rank
    FROM normalized_runs
)
SELECT site_id, config_hash, run_id, model_type, CAST(recency_rank AS INTEGER) AS recency_rank
FROM ranked
WHERE recency_rank <= 50
  AND ((model_type IS NOT NULL AND model_type <> '' AND len(artifacts) > 0)
       OR (model_type = 'PROPHET' AND (test_rmse IS NOT NULL OR test_mae IS NOT NULL OR test_mse IS NOT NULL)))
