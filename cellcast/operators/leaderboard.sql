-- needs: normalized_runs
SELECT site_id, config_hash, CAST(rank AS INTEGER) AS rank, run_id, model_type, score FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, config_hash ORDER BY score ASC NULLS LAST, start_time DESC, run_id ASC) AS rank
    FROM normalized_runs
) WHERE rank <= 50
