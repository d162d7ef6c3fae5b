SELECT id, city, date, hour, temperature_c, precipitation_mm, windspeed_kmh, cloudcover_pct, weathercode,
    count(*) OVER same_hour AS copies,
    count(DISTINCT [temperature_c, precipitation_mm, windspeed_kmh, cloudcover_pct, weathercode]) OVER same_hour > 1
        AS conflicting
FROM {{_hours}}
WINDOW same_hour AS (PARTITION BY city, date, hour)
QUALIFY id = min(id) OVER same_hour
