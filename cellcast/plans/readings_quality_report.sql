-- needs: clean_readings, missing_report, infer_frequency
WITH raw AS (SELECT * FROM cell_readings),
distinct_rows AS (
    SELECT site_id, ts, count(*) AS copies FROM raw
    GROUP BY site_id, district, ts, down, up, rnti_count, mcs_down, mcs_down_var, mcs_up, mcs_up_var,
        rb_down, rb_down_var, rb_up, rb_up_var, source_file, ingested_at
),
counts AS (
    SELECT site_id, sum(copies) AS raw_rows, count(*) AS distinct_rows FROM distinct_rows GROUP BY site_id
),
conflicts AS (
    SELECT site_id, count(*) AS conflicting_instants FROM (
        SELECT site_id, ts FROM distinct_rows GROUP BY site_id, ts HAVING count(*) > 1
    ) GROUP BY site_id
),
late AS (
    SELECT site_id, count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 3600000000) AS late_rows
    FROM raw GROUP BY site_id
),
span AS (SELECT site_id, min(ts) AS first_ts, max(ts) AS last_ts FROM clean_readings GROUP BY site_id)
SELECT c.site_id, c.raw_rows, c.raw_rows - c.distinct_rows AS repeated_rows,
    coalesce(k.conflicting_instants, 0) AS conflicting_instants, coalesce(l.late_rows, 0) AS late_rows,
    coalesce(m.n_rows, 0) AS clean_rows, m.missing_cells_pct, f.modal_gap_us, f.label, s.first_ts, s.last_ts
FROM counts c
LEFT JOIN conflicts k USING (site_id)
LEFT JOIN late l USING (site_id)
LEFT JOIN missing_report m USING (site_id)
LEFT JOIN infer_frequency f USING (site_id)
LEFT JOIN span s USING (site_id)
