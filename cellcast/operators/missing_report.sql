-- needs: clean_readings
WITH m AS (SELECT site_id, CAST(down IS NULL AS BIGINT) + CAST(up IS NULL AS BIGINT) + CAST(rnti_count IS NULL AS BIGINT) + CAST(mcs_down IS NULL AS BIGINT) + CAST(mcs_down_var IS NULL AS BIGINT) + CAST(mcs_up IS NULL AS BIGINT) + CAST(mcs_up_var IS NULL AS BIGINT) + CAST(rb_down IS NULL AS BIGINT) + CAST(rb_down_var IS NULL AS BIGINT) + CAST(rb_up IS NULL AS BIGINT) + CAST(rb_up_var IS NULL AS BIGINT) AS nc FROM clean_readings)
SELECT site_id, count(*) AS n_rows, 12 * count(*) AS total_cells, sum(nc) AS missing_cells,
    100.0 * sum(nc) / (12 * count(*)) AS missing_cells_pct,
    count(*) FILTER (WHERE nc > 0) AS rows_with_missing,
    100.0 * count(*) FILTER (WHERE nc > 0) / count(*) AS rows_with_missing_pct
FROM m GROUP BY site_id
