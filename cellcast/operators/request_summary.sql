-- needs: predict_calls
WITH latest AS (
    SELECT instance, queue_wait_ms AS last_wait_ms, response_time_ms AS last_duration_ms FROM predict_calls
    QUALIFY row_number() OVER (PARTITION BY instance ORDER BY ts DESC, call_id DESC) = 1
),
last_err AS (
    SELECT instance, error AS last_error FROM predict_calls WHERE error IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instance ORDER BY ts DESC, call_id DESC) = 1
),
counts AS (
    SELECT instance,
        count(*) FILTER (WHERE status_code = 200 AND NOT coalesce(cached, false)) AS completed,
        count(*) FILTER (WHERE coalesce(cached, false)) AS cached,
        count(*) FILTER (WHERE status_code = 429 AND coalesce(contains(error, 'queue full'), false)) AS rejected_full,
        count(*) FILTER (WHERE status_code = 429 AND NOT coalesce(contains(error, 'queue full'), false)) AS rejected_busy,
        count(*) FILTER (WHERE status_code = 504) AS timeouts,
        count(*) FILTER (WHERE status_code = 500 OR status_code IS NULL) AS errors,
        avg(queue_wait_ms) AS mean_wait_ms
    FROM predict_calls GROUP BY instance
)
SELECT c.*, l.last_wait_ms, l.last_duration_ms, e.last_error
FROM counts c JOIN latest l USING (instance) LEFT JOIN last_err e USING (instance)
