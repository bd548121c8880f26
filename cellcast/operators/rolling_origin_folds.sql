-- needs: clean_readings
WITH numbered AS (
    SELECT site_id, ts, row_number() OVER (PARTITION BY site_id ORDER BY ts) - 1 AS r,
        count(*) OVER (PARTITION BY site_id) AS n
    FROM clean_readings
),
sized AS (
    SELECT *, greatest(1, n // 3) AS h FROM numbered WHERE n >= 2
),
folded AS (
    SELECT *, greatest(1, n // h - 1) AS folds FROM sized
),
expanded AS (
    SELECT f.*, i AS fold, n - h - (folds - 1 - i) * h AS cutoff
    FROM folded f, range(0, 1000) t(i)
    WHERE i < folds
)
SELECT e.site_id, CAST(e.fold AS INTEGER) AS fold, e.ts,
    CASE WHEN e.r < e.cutoff THEN 'train' ELSE 'test' END AS part,
    c.ts AS cutoff_ts
FROM expanded e
JOIN numbered c ON c.site_id = e.site_id AND c.r = e.cutoff
WHERE e.cutoff >= 1 AND e.r < e.cutoff + e.h
