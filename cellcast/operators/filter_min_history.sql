-- needs: clean_readings
SELECT site_id, ts, count(*) OVER (PARTITION BY site_id) AS n_rows
FROM clean_readings
QUALIFY count(*) OVER (PARTITION BY site_id) >= 11
