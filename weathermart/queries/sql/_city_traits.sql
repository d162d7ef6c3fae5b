-- The four traits that climates are told apart by, for the cities that have them all.
SELECT city, avg(temperature_c) FILTER (temperature_c BETWEEN -60 AND 60) AS temp_c, avg(windspeed_kmh) AS wind_kmh,
    avg(cloudcover_pct) AS cloud_pct, avg((precipitation_mm > 0)::INT) AS wet_share
FROM {{_hours}}
GROUP BY city
HAVING temp_c + wind_kmh + cloud_pct + wet_share IS NOT NULL
