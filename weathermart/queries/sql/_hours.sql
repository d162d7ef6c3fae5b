-- The hourly history, with null for numbers that are not finite.
SELECT * REPLACE (
    if(isfinite(temperature_c), temperature_c, NULL) AS temperature_c,
    if(isfinite(precipitation_mm), precipitation_mm, NULL) AS precipitation_mm,
    if(isfinite(windspeed_kmh), windspeed_kmh, NULL) AS windspeed_kmh,
    if(isfinite(cloudcover_pct), cloudcover_pct, NULL) AS cloudcover_pct)
FROM raw_weather
