-- needs: clean_readings
WITH numbered AS (
    SELECT site_id, ts, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS position,
        count(*) OVER (PARTITION BY site_id) AS n
    FROM clean_readings
)
SELECT site_id, ts, position,
    CASE WHEN position <= (CASE WHEN floor(n * 0.8) <= 1 OR floor(n * 0.8) >= n THEN greatest(2, floor(n * 0.8)) ELSE floor(n * 0.8) END)
         THEN 'train' ELSE 'test' END AS split
FROM numbered
