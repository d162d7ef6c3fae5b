SELECT payload_id, pos, city, date, hour, temperature_c, precipitation_mm, windspeed_kmh, cloudcover_pct, weathercode
FROM {{_first_fetched_hours}}
