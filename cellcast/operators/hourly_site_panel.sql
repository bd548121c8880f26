-- needs: resample
SELECT *,
    sin(2 * pi() * (hour(bin_start) * 60 + minute(bin_start)) / 1440.0) AS min_of_day_sin,
    cos(2 * pi() * (hour(bin_start) * 60 + minute(bin_start)) / 1440.0) AS min_of_day_cos,
    sin(2 * pi() * ((dayofweek(bin_start) + 6) % 7) / 7.0) AS day_of_week_sin,
    cos(2 * pi() * ((dayofweek(bin_start) + 6) % 7) / 7.0) AS day_of_week_cos,
    sin(2 * pi() * dayofyear(bin_start) / 365.25) AS day_of_year_sin,
    cos(2 * pi() * dayofyear(bin_start) / 365.25) AS day_of_year_cos
FROM resample
