SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM api_calls WHERE name = '/predict'
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ts) = 1
