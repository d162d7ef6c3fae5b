SELECT n.*, o.weather_label AS old_weather_label, o.late_rows
FROM {{stage_weather_days}} AS n
JOIN {{stage_weather_incremental}} AS o USING (city, date)
WHERE (n.avg_temp_c, n.total_precip_mm, n.avg_windspeed, n.avg_cloudcover, n.dominant_code, n.weather_label)
    IS DISTINCT FROM
    (o.avg_temp_c, o.total_precip_mm, o.avg_windspeed, o.avg_cloudcover, o.dominant_code, o.weather_label)
