SELECT city, date, d.weather_label, d.avg_temp_c, d.total_precip_mm, count(*) AS facts,
    count(*) FILTER (
        (d.weather_label, d.avg_temp_c, d.total_precip_mm)
        IS DISTINCT FROM (f.weather_label, f.avg_temp_c, f.total_precip_mm)
    ) AS outdated_facts
FROM {{stage_weather_days}} AS d
JOIN {{_facts}} AS f USING (city, date)
GROUP BY ALL
HAVING outdated_facts > 0
