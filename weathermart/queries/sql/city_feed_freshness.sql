WITH configured AS (
    SELECT name AS city, count(*) AS site_count FROM locations GROUP BY name
), stored AS (
    SELECT city, count(*) AS row_count, count(*) FILTER (ingested_at::DATE > date) AS late, max(date) AS last_date
    FROM raw_weather
    GROUP BY city
)
SELECT city, coalesce(site_count, 0) AS sites, coalesce(row_count, 0) AS stored_rows, coalesce(late, 0) AS late_rows,
    last_date, (max(last_date) OVER () - last_date)::INT AS days_behind,
    CASE
        WHEN site_count IS NULL THEN 'unconfigured'
        WHEN row_count IS NULL THEN 'never_loaded'
        WHEN days_behind = 0 THEN 'current'
        WHEN days_behind <= 7 THEN 'behind'
        ELSE 'stale'
    END AS feed_state
FROM configured
FULL JOIN stored USING (city)
