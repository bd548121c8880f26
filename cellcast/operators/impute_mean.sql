-- needs: clean_readings
WITH stats AS (
    SELECT
        site_id,
        avg(down) AS m_down,
        avg(up) AS m_up,
        avg(rnti_count) AS m_rnti_count,
        avg(mcs_down) AS m_mcs_down,
        avg(mcs_down_var) AS m_mcs_down_var,
        avg(mcs_up) AS m_mcs_up,
        avg(mcs_up_var) AS m_mcs_up_var,
        avg(rb_down) AS m_rb_down,
        avg(rb_down_var) AS m_rb_down_var,
        avg(rb_up) AS m_rb_up,
        avg(rb_up_var) AS m_rb_up_var
    FROM clean_readings
    GROUP BY site_id
)
SELECT
    r.site_id,
    r.ts,
    coalesce(r.down, s.m_down) AS down,
    coalesce(r.up, s.m_up) AS up,
    coalesce(r.rnti_count, s.m_rnti_count) AS rnti_count,
    coalesce(r.mcs_down, s.m_mcs_down) AS mcs_down,
    coalesce(r.mcs_down_var, s.m_mcs_down_var) AS mcs_down_var,
    coalesce(r.mcs_up, s.m_mcs_up) AS mcs_up,
    coalesce(r.mcs_up_var, s.m_mcs_up_var) AS mcs_up_var,
    coalesce(r.rb_down, s.m_rb_down) AS rb_down,
    coalesce(r.rb_down_var, s.m_rb_down_var) AS rb_down_var,
    coalesce(r.rb_up, s.m_rb_up) AS rb_up,
    coalesce(r.rb_up_var, s.m_rb_up_var) AS rb_up_var
FROM clean_readings r
JOIN stats s USING (site_id)
