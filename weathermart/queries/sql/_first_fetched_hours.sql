-- Each hour as the first good payload gave it.
SELECT *
FROM {{flatten_weather_payloads}}
QUALIFY rank() OVER (PARTITION BY city, date, hour ORDER BY fetched_at, payload_id) = 1
