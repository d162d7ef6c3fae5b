WITH in_time AS (FROM raw_weather WHERE ingested_at::DATE - date <= 7)
SELECT *
FROM (WITH raw_weather AS (FROM in_time) FROM {{stage_weather_days}})
JOIN (SELECT city, date, count(*) AS hourly_rows FROM in_time GROUP BY ALL) USING (city, date)
