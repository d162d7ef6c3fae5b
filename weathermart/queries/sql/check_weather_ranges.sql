SELECT city, date, count(*) AS hourly_rows, count(*) FILTER (temperature_c < -60) AS cold_rows,
    count(*) FILTER (temperature_c > 60) AS hot_rows, sum(precipitation_mm::DECIMAL(18, 8))::DOUBLE AS total_precip_mm,
    coalesce(total_precip_mm > 500, false) AS too_wet
FROM {{_hours}}
GROUP BY city, date
HAVING cold_rows > 0 OR hot_rows > 0 OR too_wet
