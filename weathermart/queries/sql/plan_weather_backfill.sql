WITH expected AS (
    SELECT name AS city, min(location_id) AS location_id,
        unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM raw_weather))::DATE AS date
    FROM locations
    GROUP BY name
), incomplete AS (
    SELECT city, location_id, date, 24 - count(DISTINCT hour) FILTER (hour BETWEEN 0 AND 23) AS missing
    FROM expected
    LEFT JOIN raw_weather USING (city, date)
    GROUP BY ALL
    HAVING missing > 0
), gaps AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INT AS gap FROM incomplete
)
SELECT city, min(date) AS start_date, max(date) AS end_date, location_id, sum(missing)::BIGINT AS missing_hours
FROM (SELECT *, (row_number() OVER (PARTITION BY city, gap ORDER BY date) - 1) // 8 AS request FROM gaps)
GROUP BY city, location_id, gap, request
