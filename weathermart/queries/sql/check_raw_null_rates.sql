WITH cells AS (
    SELECT 'raw_weather' AS table_name, ingested_at,
        unnest(['hour', 'temperature_c', 'precipitation_mm', 'windspeed_kmh', 'cloudcover_pct', 'weathercode'])
            AS column_name,
        unnest([hour, temperature_c, precipitation_mm, windspeed_kmh, cloudcover_pct, weathercode]) IS NULL AS is_null
    FROM {{_hours}}
    UNION ALL
    SELECT 'raw_apps', ingested_at,
        unnest(['app', 'category', 'rating', 'reviews', 'installs', 'type', 'price', 'content_rating', 'genres']),
        unnest([app IS NULL, category IS NULL, isfinite(rating) IS NOT TRUE, reviews IS NULL, installs IS NULL,
            type IS NULL, isfinite(price) IS NOT TRUE, content_rating IS NULL, genres IS NULL])
    FROM raw_apps
)
SELECT table_name, ingested_at::DATE AS load_date, column_name, count(*) AS row_count,
    count(*) FILTER (is_null) AS null_rows, 100 * null_rows / row_count AS null_pct,
    null_rows * 10 <= row_count AS passed
FROM cells
GROUP BY table_name, load_date, column_name
