-- needs: clean_readings
SELECT site_id, ts,
    sin(2 * pi() * (hour(ts) * 60 + minute(ts)) / 1440.0) AS min_of_day_sin,
    cos(2 * pi() * (hour(ts) * 60 + minute(ts)) / 1440.0) AS min_of_day_cos,
    sin(2 * pi() * ((dayofweek(ts) + 6) % 7) / 7.0) AS day_of_week_sin,
    cos(2 * pi() * ((dayofweek(ts) + 6) % 7) / 7.0) AS day_of_week_cos,
    sin(2 * pi() * dayofyear(ts) / 365.25) AS day_of_year_sin,
    cos(2 * pi() * dayofyear(ts) / 365.25) AS day_of_year_cos
FROM clean_readings
