-- needs: clean_readings
WITH gaps AS (
    SELECT site_id, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY site_id ORDER BY ts)) AS gap
    FROM clean_readings
),
sizes AS (SELECT site_id, count(*) AS n_rows FROM clean_readings GROUP BY site_id HAVING count(*) >= 2),
counted AS (SELECT site_id, gap, count(*) AS c FROM gaps WHERE gap IS NOT NULL GROUP BY site_id, gap),
modal AS (
    SELECT site_id, gap AS modal_gap_us
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY c DESC, gap) = 1
),
near AS (
    SELECT g.site_id, count(*) AS near
    FROM gaps g JOIN modal m USING (site_id)
    WHERE abs(g.gap - m.modal_gap_us) <= 10000
    GROUP BY g.site_id
)
SELECT
    s.site_id, s.n_rows, m.modal_gap_us,
    coalesce(n.near, 0) / s.n_rows AS share,
    CASE WHEN coalesce(n.near, 0) / s.n_rows < 0.75 THEN 'highly_irregular'
         WHEN coalesce(n.near, 0) / s.n_rows < 0.98 THEN 'irregular' ELSE 'regular' END AS label
FROM sizes s JOIN modal m USING (site_id) LEFT JOIN near n USING (site_id)
