-- needs: clean_readings
WITH stats AS (
    SELECT
        site_id,
        quantile_cont(down, 0.25) AS q1_down,
        quantile_cont(down, 0.75) AS q3_down,
        quantile_cont(up, 0.25) AS q1_up,
        quantile_cont(up, 0.75) AS q3_up,
        quantile_cont(rnti_count, 0.25) AS q1_rnti_count,
        quantile_cont(rnti_count, 0.75) AS q3_rnti_count,
        quantile_cont(mcs_down, 0.25) AS q1_mcs_down,
        quantile_cont(mcs_down, 0.75) AS q3_mcs_down,
        quantile_cont(mcs_down_var, 0.25) AS q1_mcs_down_var,
        quantile_cont(mcs_down_var, 0.75) AS q3_mcs_down_var,
        quantile_cont(mcs_up, 0.25) AS q1_mcs_up,
        quantile_cont(mcs_up, 0.75) AS q3_mcs_up,
        quantile_cont(mcs_up_var, 0.25) AS q1_mcs_up_var,
        quantile_cont(mcs_up_var, 0.75) AS q3_mcs_up_var,
        quantile_cont(rb_down, 0.25) AS q1_rb_down,
        quantile_cont(rb_down, 0.75) AS q3_rb_down,
        quantile_cont(rb_down_var, 0.25) AS q1_rb_down_var,
        quantile_cont(rb_down_var, 0.75) AS q3_rb_down_var,
        quantile_cont(rb_up, 0.25) AS q1_rb_up,
        quantile_cont(rb_up, 0.75) AS q3_rb_up,
        quantile_cont(rb_up_var, 0.25) AS q1_rb_up_var,
        quantile_cont(rb_up_var, 0.75) AS q3_rb_up_var
    FROM clean_readings
    GROUP BY site_id
)
SELECT
    r.site_id,
    r.ts,
    CASE WHEN r.down IS NULL THEN NULL ELSE least(greatest(r.down, s.q1_down - 1.5 * (s.q3_down - s.q1_down)), s.q3_down + 1.5 * (s.q3_down - s.q1_down)) END AS down,
    CASE WHEN r.up IS NULL THEN NULL ELSE least(greatest(r.up, s.q1_up - 1.5 * (s.q3_up - s.q1_up)), s.q3_up + 1.5 * (s.q3_up - s.q1_up)) END AS up,
    CASE WHEN r.rnti_count IS NULL THEN NULL ELSE least(greatest(r.rnti_count, s.q1_rnti_count - 1.5 * (s.q3_rnti_count - s.q1_rnti_count)), s.q3_rnti_count + 1.5 * (s.q3_rnti_count - s.q1_rnti_count)) END AS rnti_count,
    CASE WHEN r.mcs_down IS NULL THEN NULL ELSE least(greatest(r.mcs_down, s.q1_mcs_down - 1.5 * (s.q3_mcs_down - s.q1_mcs_down)), s.q3_mcs_down + 1.5 * (s.q3_mcs_down - s.q1_mcs_down)) END AS mcs_down,
    CASE WHEN r.mcs_down_var IS NULL THEN NULL ELSE least(greatest(r.mcs_down_var, s.q1_mcs_down_var - 1.5 * (s.q3_mcs_down_var - s.q1_mcs_down_var)), s.q3_mcs_down_var + 1.5 * (s.q3_mcs_down_var - s.q1_mcs_down_var)) END AS mcs_down_var,
    CASE WHEN r.mcs_up IS NULL THEN NULL ELSE least(greatest(r.mcs_up, s.q1_mcs_up - 1.5 * (s.q3_mcs_up - s.q1_mcs_up)), s.q3_mcs_up + 1.5 * (s.q3_mcs_up - s.q1_mcs_up)) END AS mcs_up,
    CASE WHEN r.mcs_up_var IS NULL THEN NULL ELSE least(greatest(r.mcs_up_var, s.q1_mcs_up_var - 1.5 * (s.q3_mcs_up_var - s.q1_mcs_up_var)), s.q3_mcs_up_var + 1.5 * (s.q3_mcs_up_var - s.q1_mcs_up_var)) END AS mcs_up_var,
    CASE WHEN r.rb_down IS NULL THEN NULL ELSE least(greatest(r.rb_down, s.q1_rb_down - 1.5 * (s.q3_rb_down - s.q1_rb_down)), s.q3_rb_down + 1.5 * (s.q3_rb_down - s.q1_rb_down)) END AS rb_down,
    CASE WHEN r.rb_down_var IS NULL THEN NULL ELSE least(greatest(r.rb_down_var, s.q1_rb_down_var - 1.5 * (s.q3_rb_down_var - s.q1_rb_down_var)), s.q3_rb_down_var + 1.5 * (s.q3_rb_down_var - s.q1_rb_down_var)) END AS rb_down_var,
    CASE WHEN r.rb_up IS NULL THEN NULL ELSE least(greatest(r.rb_up, s.q1_rb_up - 1.5 * (s.q3_rb_up - s.q1_rb_up)), s.q3_rb_up + 1.5 * (s.q3_rb_up - s.q1_rb_up)) END AS rb_up,
    CASE WHEN r.rb_up_var IS NULL THEN NULL ELSE least(greatest(r.rb_up_var, s.q1_rb_up_var - 1.5 * (s.q3_rb_up_var - s.q1_rb_up_var)), s.q3_rb_up_var + 1.5 * (s.q3_rb_up_var - s.q1_rb_up_var)) END AS rb_up_var
FROM clean_readings r
JOIN stats s USING (site_id)
