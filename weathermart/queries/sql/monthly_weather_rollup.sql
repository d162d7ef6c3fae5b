SELECT CASE grouping(city, month_start) WHEN 0 THEN 'city_month' WHEN 1 THEN 'city' WHEN 2 THEN 'month' ELSE 'all' END
        AS grain,
    city, month_start, count(*) AS city_days, sum(is_rainy)::BIGINT AS rainy_days, sum(is_sunny)::BIGINT AS sunny_days,
    avg(avg_temp_c) AS avg_temp_c, min(avg_temp_c) AS min_temp_c, max(avg_temp_c) AS max_temp_c,
    avg(total_precip_mm) AS avg_precip_mm
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM {{stage_weather_days}})
GROUP BY CUBE (city, month_start)
HAVING count(*) > 0
