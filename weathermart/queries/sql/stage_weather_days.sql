WITH totals AS (
    -- Sums in hundred-millionths, so that a half stays an exact half.
    SELECT city, date,
        sum((temperature_c * 1e8)::HUGEINT) / (count(temperature_c) * 1e6) AS temp,
        sum((windspeed_kmh * 1e8)::HUGEINT) / (count(windspeed_kmh) * 1e6) AS wind,
        sum((cloudcover_pct * 1e8)::HUGEINT) / (count(cloudcover_pct) * 1e6) AS cloud,
        sum((precipitation_mm * 1e8)::HUGEINT) / 1e6 AS rain
    FROM {{_hours}}
    GROUP BY city, date
), codes AS (
    SELECT city, date, weathercode AS code
    FROM raw_weather
    WHERE weathercode IS NOT NULL
    GROUP BY city, date, weathercode
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY count(*) DESC, weathercode) = 1
)
SELECT city, date, round_even(temp, 0) / 100 AS avg_temp_c, round_even(rain, 0) / 100 AS total_precip_mm,
    round_even(wind, 0) / 100 AS avg_windspeed, round_even(cloud, 0) / 100 AS avg_cloudcover, code AS dominant_code,
    CASE
        WHEN code = 0 THEN 'Sunny'
        WHEN code BETWEEN 45 AND 49 THEN 'Foggy'
        WHEN code BETWEEN 51 AND 67 OR code BETWEEN 80 AND 82 THEN 'Rainy'
        WHEN code BETWEEN 71 AND 77 OR code BETWEEN 85 AND 86 THEN 'Snowy'
        WHEN code BETWEEN 95 AND 99 THEN 'Stormy'
        WHEN rain > 200 THEN 'Rainy'
        WHEN rain = 0 THEN 'Sunny'
        WHEN rain IS NOT NULL THEN 'Cloudy'
        WHEN code BETWEEN 1 AND 3 THEN 'Partly Cloudy'
        ELSE 'Unknown'
    END AS weather_label,
    (weather_label IN ('Rainy', 'Stormy'))::INT AS is_rainy, (weather_label = 'Sunny')::INT AS is_sunny
FROM totals
LEFT JOIN codes USING (city, date)
