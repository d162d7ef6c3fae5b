WITH readings AS (
    SELECT *, date + to_hours(hour) AS stamp
    FROM {{flatten_weather_payloads}}
    WHERE temperature_c BETWEEN -60 AND 60
    QUALIFY row_number() OVER (PARTITION BY payload_id, date, hour ORDER BY pos) = 1
), observations AS (
    SELECT location_id, stamp, temperature_c AS observed_c
    FROM readings
    WHERE stamp <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY location_id, stamp ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT ceil(date_diff('microsecond', fetched_at, stamp) / 3600e6)::INT AS lead_hours, count(*) AS pairs,
    avg(temperature_c - observed_c) AS bias_c, avg(abs(temperature_c - observed_c)) AS mae_c,
    sqrt(avg((temperature_c - observed_c) ** 2)) AS rmse_c
FROM readings
JOIN observations USING (location_id, stamp)
WHERE stamp > fetched_at
GROUP BY ALL
