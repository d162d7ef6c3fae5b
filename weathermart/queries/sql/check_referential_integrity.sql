WITH checked AS (
    SELECT 'payload_location' AS link, location_id::VARCHAR AS key,
        location_id NOT IN (SELECT location_id FROM locations) AS is_orphan
    FROM weather_payloads
    UNION ALL
    SELECT 'hour_city', city, city NOT IN (SELECT name FROM locations)
    FROM raw_weather
    UNION ALL
    SELECT 'fact_day', date || city, NOT EXISTS (FROM raw_weather AS w WHERE w.city = f.city AND w.date = f.date)
    FROM fact_archive AS f
    WHERE (date < (SELECT min(date) FROM raw_weather)) IS NOT TRUE
    UNION ALL
    SELECT 'fact_category', category, NOT EXISTS (FROM {{stage_apps}} AS a WHERE a.category = f.category)
    FROM fact_archive AS f
    WHERE category IS NOT NULL
)
SELECT link, count(key) AS checked_rows, count(key) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT key) FILTER (is_orphan) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT unnest(['payload_location', 'hour_city', 'fact_day', 'fact_category']) AS link)
LEFT JOIN checked USING (link)
GROUP BY link
