-- needs: clean_readings
WITH spans AS (
    SELECT site_id, min(ts) AS first_ts, max(ts) AS last_ts,
        (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0 AS days
    FROM clean_readings
    GROUP BY site_id
),
sized AS (
    SELECT *, CAST(round_even(0.6 * days, 0) AS INTEGER) AS initial_days, CAST(round_even(0.15 * days, 0) AS INTEGER) AS period_days,
        CAST(round_even(0.1 * days, 0) AS INTEGER) AS horizon_days
    FROM spans
),
cutoffs AS (
    SELECT *, last_ts - to_days(horizon_days) - to_days(CAST(k * period_days AS INTEGER)) AS cutoff
    FROM sized, range(100) steps(k)
    WHERE initial_days > 0 AND period_days > 0 AND horizon_days > 0
)
SELECT c.site_id, CAST(row_number() OVER (PARTITION BY c.site_id ORDER BY c.cutoff) - 1 AS INTEGER) AS fold, c.cutoff,
    c.initial_days, c.period_days, c.horizon_days,
    (SELECT count(*) FROM clean_readings r WHERE r.site_id = c.site_id AND r.ts <= c.cutoff) AS train_rows,
    (SELECT count(*) FROM clean_readings r WHERE r.site_id = c.site_id AND r.ts > c.cutoff AND r.ts <= c.cutoff + to_days(c.horizon_days)) AS test_rows
FROM cutoffs c
WHERE c.cutoff >= c.first_ts + to_days(c.initial_days)
