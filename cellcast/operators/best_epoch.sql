WITH dedup AS (
    SELECT run_id, epoch, value AS loss FROM epoch_metrics WHERE metric = 'val_loss'
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, value ASC NULLS LAST) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS i,
        CASE WHEN (lower(CAST(loss AS VARCHAR)) LIKE '%nan') THEN NULL ELSE loss END AS l
    FROM dedup
),
scan AS (
    WITH RECURSIVE s(run_id, i, best, best_epoch, misses, stop) AS (
        SELECT run_id, 0, CAST('inf' AS DOUBLE), CAST(NULL AS INTEGER), 0, CAST(NULL AS INTEGER)
        FROM (SELECT DISTINCT run_id FROM numbered)
        UNION ALL
        SELECT s.run_id, s.i + 1,
            CASE WHEN s.stop IS NULL AND n.l IS NOT NULL AND n.l <= s.best THEN n.l ELSE s.best END,
            CASE WHEN s.stop IS NULL AND n.l IS NOT NULL AND n.l <= s.best THEN n.epoch ELSE s.best_epoch END,
            CASE WHEN s.stop IS NOT NULL THEN s.misses WHEN n.l IS NOT NULL AND n.l <= s.best THEN 0 ELSE s.misses + 1 END,
            CASE WHEN s.stop IS NOT NULL THEN s.stop
                 WHEN NOT (n.l IS NOT NULL AND n.l <= s.best) AND s.misses + 1 >= 10 THEN n.epoch ELSE NULL END
        FROM s JOIN numbered n ON n.run_id = s.run_id AND n.i = s.i + 1
    )
    SELECT * FROM s
)
SELECT s.run_id, CAST(c.n AS BIGINT) AS n_epochs, s.best_epoch,
    CASE WHEN s.best_epoch IS NOT NULL THEN s.best END AS best_loss, s.stop AS stop_epoch
FROM scan s
JOIN (SELECT run_id, count(*) AS n FROM numbered GROUP BY run_id) c USING (run_id)
WHERE s.i = c.n
