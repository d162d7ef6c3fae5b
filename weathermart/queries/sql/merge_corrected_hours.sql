WITH stored AS (
    SELECT * FROM {{_hours}}
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY id) = 1
), incoming AS (
    SELECT * FROM {{flatten_weather_payloads}}
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
)
SELECT city, date, hour, if(s.id IS NULL, 'insert', 'update') AS action, payload_id,
    i.temperature_c, i.precipitation_mm, i.windspeed_kmh, i.cloudcover_pct, i.weathercode, fetched_at AS ingested_at
FROM incoming AS i
LEFT JOIN stored AS s USING (city, date, hour)
WHERE s.id IS NULL OR (fetched_at > s.ingested_at
    AND [i.temperature_c, i.precipitation_mm, i.windspeed_kmh, i.cloudcover_pct, i.weathercode]
        IS DISTINCT FROM [s.temperature_c, s.precipitation_mm, s.windspeed_kmh, s.cloudcover_pct, s.weathercode])
