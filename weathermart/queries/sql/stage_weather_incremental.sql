WITH loads AS (
    SELECT *, min(ingested_at::DATE) OVER (PARTITION BY city, date) AS staged_on FROM raw_weather
), counts AS (
    SELECT city, date, staged_on, count(*) FILTER (ingested_at::DATE = staged_on) AS used_rows,
        count(*) FILTER (ingested_at::DATE > staged_on) AS late_rows
    FROM loads
    GROUP BY ALL
)
SELECT *
FROM (WITH raw_weather AS (FROM loads WHERE ingested_at::DATE = staged_on) FROM {{stage_weather_days}})
JOIN counts USING (city, date)
