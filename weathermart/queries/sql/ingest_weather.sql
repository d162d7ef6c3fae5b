SELECT city, latitude, longitude, date, hour,
    temperature_c, precipitation_mm, windspeed_kmh, cloudcover_pct, weathercode, fetched_at AS ingested_at
FROM {{_first_fetched_hours}}
ANTI JOIN raw_weather USING (city, date, hour)
