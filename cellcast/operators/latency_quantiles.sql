-- needs: predict_calls
WITH h AS (
    SELECT make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS window_start, count(*) AS calls,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 0.01) AS c0,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 0.05) AS c1,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 0.1) AS c2,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 0.25) AS c3,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 0.5) AS c4,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 1.0) AS c5,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 2.0) AS c6,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 5.0) AS c7,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 10.0) AS c8,
        count(*) FILTER (WHERE response_time_ms / 1000.0 <= 30.0) AS c9
    FROM predict_calls GROUP BY 1
)
SELECT window_start, calls, CASE WHEN c0 >= 0.5 * calls THEN 0.0 + (0.01 - 0.0) * (0.5 * calls - 0) / (c0 - 0) WHEN c1 >= 0.5 * calls THEN 0.01 + (0.05 - 0.01) * (0.5 * calls - c0) / (c1 - c0) WHEN c2 >= 0.5 * calls THEN 0.05 + (0.1 - 0.05) * (0.5 * calls - c1) / (c2 - c1) WHEN c3 >= 0.5 * calls THEN 0.1 + (0.25 - 0.1) * (0.5 * calls - c2) / (c3 - c2) WHEN c4 >= 0.5 * calls THEN 0.25 + (0.5 - 0.25) * (0.5 * calls - c3) / (c4 - c3) WHEN c5 >= 0.5 * calls THEN 0.5 + (1.0 - 0.5) * (0.5 * calls - c4) / (c5 - c4) WHEN c6 >= 0.5 * calls THEN 1.0 + (2.0 - 1.0) * (0.5 * calls - c5) / (c6 - c5) WHEN c7 >= 0.5 * calls THEN 2.0 + (5.0 - 2.0) * (0.5 * calls - c6) / (c7 - c6) WHEN c8 >= 0.5 * calls THEN 5.0 + (10.0 - 5.0) * (0.5 * calls - c7) / (c8 - c7) WHEN c9 >= 0.5 * calls THEN 10.0 + (30.0 - 10.0) * (0.5 * calls - c8) / (c9 - c8) ELSE 30.0 END AS p50_s, CASE WHEN c0 >= 0.95 * calls THEN 0.0 + (0.01 - 0.0) * (0.95 * calls - 0) / (c0 - 0) WHEN c1 >= 0.95 * calls THEN 0.01 + (0.05 - 0.01) * (0.95 * calls - c0) / (c1 - c0) WHEN c2 >= 0.95 * calls THEN 0.05 + (0.1 - 0.05) * (0.95 * calls - c1) / (c2 - c1) WHEN c3 >= 0.95 * calls THEN 0.1 + (0.25 - 0.1) * (0.95 * calls - c2) / (c3 - c2) WHEN c4 >= 0.95 * calls THEN 0.25 + (0.5 - 0.25) * (0.95 * calls - c3) / (c4 - c3) WHEN c5 >= 0.95 * calls THEN 0.5 + (1.0 - 0.5) * (0.95 * calls - c4) / (c5 - c4) WHEN c6 >= 0.95 * calls THEN 1.0 + (2.0 - 1.0) * (0.95 * calls - c5) / (c6 - c5) WHEN c7 >= 0.95 * calls THEN 2.0 + (5.0 - 2.0) * (0.95 * calls - c6) / (c7 - c6) WHEN c8 >= 0.95 * calls THEN 5.0 + (10.0 - 5.0) * (0.95 * calls - c7) / (c8 - c7) WHEN c9 >= 0.95 * calls THEN 10.0 + (30.0 - 10.0) * (0.95 * calls - c8) / (c9 - c8) ELSE 30.0 END AS p95_s FROM h
