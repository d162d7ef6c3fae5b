SELECT id, city, date, category, d.weather_label, d.avg_temp_c, d.total_precip_mm, f.weather_label AS old_weather_label
FROM {{_facts}} AS f
JOIN {{stage_weather_days}} AS d USING (city, date)
WHERE (d.weather_label, d.avg_temp_c, d.total_precip_mm)
    IS DISTINCT FROM (f.weather_label, f.avg_temp_c, f.total_precip_mm)
