-- needs: clean_readings, infer_frequency
WITH numbered AS (
    SELECT site_id, ts, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS pos FROM clean_readings
),
wanted AS (
    SELECT p.site_id, p.ts, l.n, make_timestamp(epoch_us(p.ts) - l.n * f.modal_gap_us) AS lag_ts
    FROM numbered p
    JOIN infer_frequency f USING (site_id)
    CROSS JOIN (SELECT unnest([1, 2, 3]) AS n) l
    WHERE p.pos > 3
),
long AS (
    SELECT w.site_id, w.ts, 'down' AS feature, n, r.down AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'up' AS feature, n, r.up AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'rnti_count' AS feature, n, r.rnti_count AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'mcs_down' AS feature, n, r.mcs_down AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'mcs_down_var' AS feature, n, r.mcs_down_var AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'mcs_up' AS feature, n, r.mcs_up AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'mcs_up_var' AS feature, n, r.mcs_up_var AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'rb_down' AS feature, n, r.rb_down AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'rb_down_var' AS feature, n, r.rb_down_var AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'rb_up' AS feature, n, r.rb_up AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
    UNION ALL
    SELECT w.site_id, w.ts, 'rb_up_var' AS feature, n, r.rb_up_var AS value FROM wanted w LEFT JOIN clean_readings r ON r.site_id = w.site_id AND r.ts = w.lag_ts
)
SELECT site_id, ts, feature, CAST(n AS INTEGER) AS n, feature || '_lag_' || CAST(n AS VARCHAR) AS name, value
FROM long
