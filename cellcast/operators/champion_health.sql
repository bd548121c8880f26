WITH doc AS (
    SELECT topic, partition, "offset", published_at AT TIME ZONE 'UTC' AS published_at,
        CASE WHEN json_valid(value) THEN value ELSE 'null' END AS body
    FROM bus_messages
),
sent AS (
    SELECT topic, partition, "offset", published_at,
        CASE WHEN json_type(body, '$.run_id') = 'VARCHAR' THEN json_extract_string(body, '$.run_id') END AS run_id,
        CASE WHEN json_type(body, '$.identifier') = 'VARCHAR' THEN json_extract_string(body, '$.identifier') END AS identifier,
        CASE WHEN json_type(body, '$.config_hash') = 'VARCHAR' THEN json_extract_string(body, '$.config_hash') END AS config_hash,
        CASE WHEN json_type(body, '$.prediction_hash') = 'VARCHAR' THEN json_extract_string(body, '$.prediction_hash') END AS prediction_hash,
        json_extract_string(body, '$.status') AS status,
        CASE WHEN json_type(body, '$.rmse') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract_string(body, '$.rmse') AS DOUBLE) END AS rmse
    FROM doc
    WHERE json_type(body) = 'OBJECT'
),
promoted AS (
    SELECT coalesce(nullif(identifier, ''), 'global') AS identifier, coalesce(config_hash, 'default_cfg') AS config_hash, run_id, rmse,
        row_number() OVER (
            PARTITION BY coalesce(nullif(identifier, ''), 'global'), coalesce(config_hash, 'default_cfg')
            ORDER BY published_at DESC, partition DESC, "offset" DESC
        ) AS rn
    FROM sent
    WHERE topic = 'model-selected' AND run_id <> ''
),
results AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, prediction_hash ORDER BY published_at, partition, "offset") AS rn
    FROM sent
    WHERE topic = 'performance-eval' AND status = 'SUCCESS' AND run_id <> '' AND rmse IS NOT NULL
),
live AS (
    SELECT run_id, count(*) AS live_results, avg(rmse) AS live_rmse, max(published_at) AS last_result_at
    FROM results
    WHERE rn = 1 OR prediction_hash IS NULL
    GROUP BY run_id
)
SELECT p.identifier, p.config_hash, p.run_id, p.rmse AS promoted_rmse, coalesce(l.live_results, 0) AS live_results,
    l.live_rmse, l.live_rmse / nullif(p.rmse, 0) AS ratio, l.last_result_at
FROM promoted p LEFT JOIN live l USING (run_id)
WHERE p.rn = 1
