-- needs: normalized_runs
WITH groups AS (SELECT DISTINCT site_id, config_hash FROM normalized_runs),
expected AS (SELECT unnest(['GRU', 'LSTM', 'PROPHET']) AS t),
missing AS (
    SELECT g.site_id, g.config_hash, e.t
    FROM groups g, expected e
    WHERE NOT EXISTS (
        SELECT 1 FROM normalized_runs r
        WHERE r.site_id = g.site_id AND r.config_hash = g.config_hash AND r.status = 'FINISHED' AND r.model_type = e.t
    )
)
SELECT g.site_id, g.config_hash,
    coalesce(list_sort(list(m.t) FILTER (WHERE m.t IS NOT NULL)), []) AS missing,
    count(m.t) = 0 AS complete
FROM groups g LEFT JOIN missing m USING (site_id, config_hash)
GROUP BY g.site_id, g.config_hash
