-- needs: predict_calls
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS window_start,
    CASE WHEN status_code IS NULL THEN 'connection_error' WHEN status_code = 200 THEN 'completed'
         WHEN status_code = 400 THEN 'invalid' WHEN status_code = 429 THEN 'rejected' WHEN status_code = 500 THEN 'error'
         WHEN status_code = 504 THEN 'timeout' ELSE 'other' END AS outcome,
    count(*) AS calls, count(*) / 300.0 AS rate
FROM predict_calls GROUP BY 1, 2
