-- needs: clean_readings
WITH binned AS (
    SELECT site_id, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000 AS bin, count(*) AS n_rows,
        avg(down) AS down,
        avg(up) AS up,
        avg(rnti_count) AS rnti_count,
        avg(mcs_down) AS mcs_down,
        avg(mcs_down_var) AS mcs_down_var,
        avg(mcs_up) AS mcs_up,
        avg(mcs_up_var) AS mcs_up_var,
        avg(rb_down) AS rb_down,
        avg(rb_down_var) AS rb_down_var,
        avg(rb_up) AS rb_up,
        avg(rb_up_var) AS rb_up_var
    FROM clean_readings
    GROUP BY 1, 2
),
grid AS (
    SELECT site_id, unnest(range(min(bin), max(bin) + 1, 3600000000)) AS bin
    FROM binned GROUP BY site_id
)
SELECT g.site_id, make_timestamp(g.bin) AS bin_start, coalesce(b.n_rows, 0) AS n_rows, b.down, b.up, b.rnti_count, b.mcs_down, b.mcs_down_var, b.mcs_up, b.mcs_up_var, b.rb_down, b.rb_down_var, b.rb_up, b.rb_up_var
FROM grid g LEFT JOIN binned b USING (site_id, bin)
