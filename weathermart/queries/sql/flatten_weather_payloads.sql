WITH texts AS (
    SELECT payload_id, location_id, city, latitude, longitude, fetched_at,
        unnest(range(len(stamps))) AS pos, unnest(stamps) AS stamp,
        try_cast(unnest(temps) AS DOUBLE) AS temp, try_cast(unnest(rains) AS DOUBLE) AS rain,
        try_cast(unnest(winds) AS DOUBLE) AS wind, try_cast(unnest(clouds) AS DOUBLE) AS cloud,
        try_cast(unnest(codes) AS DOUBLE) AS code
    FROM {{_parsed_payloads}}
    WHERE reason IS NULL
)
SELECT payload_id, pos::INT AS pos, location_id, city, latitude, longitude, fetched_at,
    stamp::DATE AS date, hour(stamp)::INT AS hour,
    if(isfinite(temp), temp, NULL) AS temperature_c, if(isfinite(rain), rain, NULL) AS precipitation_mm,
    if(isfinite(wind), wind, NULL) AS windspeed_kmh, if(isfinite(cloud), cloud, NULL) AS cloudcover_pct,
    try_cast(trunc(code) AS INT) AS weathercode
FROM texts
WHERE pos IS NOT NULL
