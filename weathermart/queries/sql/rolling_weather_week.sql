SELECT city, date, count(*) OVER last_week AS days_present,
    avg(avg_temp_c::DECIMAL(18, 2)) OVER last_week AS week_temp_c,
    (sum(total_precip_mm::DECIMAL(18, 2)) OVER last_week)::DOUBLE AS week_precip_mm,
    (sum(is_rainy) OVER last_week)::BIGINT AS rainy_days, (sum(is_sunny) OVER last_week)::BIGINT AS sunny_days
FROM {{stage_weather_days}}
WINDOW last_week AS (PARTITION BY city ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
