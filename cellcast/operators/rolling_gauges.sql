WITH g AS (
    SELECT DISTINCT ON (instance, sampled_at) instance, sampled_at AT TIME ZONE 'UTC' AS sampled_at, queue_length, busy_workers,
        CASE WHEN workers IS NULL OR workers = 0 THEN NULL ELSE busy_workers / workers END AS util
    FROM pool_gauges
)
SELECT a.instance, a.sampled_at,
    max(b.queue_length) AS max_queue, avg(b.queue_length) AS avg_queue,
    max(b.busy_workers) AS max_busy, avg(b.busy_workers) AS avg_busy,
    max(b.util) AS max_util, avg(b.util) AS avg_util
FROM g a JOIN g b ON a.instance = b.instance AND b.sampled_at BETWEEN a.sampled_at - INTERVAL 30 SECOND AND a.sampled_at
GROUP BY a.instance, a.sampled_at
