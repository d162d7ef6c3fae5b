WITH RECURSIVE staged AS (
    FROM {{stage_weather_days}}
), labels AS (
    SELECT DISTINCT city, weather_label FROM staged
), steps AS (
    SELECT a.city, a.weather_label, b.weather_label AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.city, a.weather_label) AS share
    FROM staged AS a
    JOIN staged AS b ON b.city = a.city AND b.date = a.date + 1
    GROUP BY a.city, a.weather_label, b.weather_label
), chances AS (
    SELECT city, 0 AS days_ahead, arg_max(weather_label, date) AS weather_label, 1::DOUBLE AS chance
    FROM staged
    GROUP BY city
    UNION ALL
    SELECT city, days_ahead + 1, coalesce(target, weather_label), sum(chance * coalesce(share, 1))
    FROM chances
    LEFT JOIN steps USING (city, weather_label)
    WHERE days_ahead < 7
    GROUP BY 1, 2, 3
)
SELECT city, days_ahead, weather_label, latest + days_ahead AS date, coalesce(chance, 0) AS chance
FROM (SELECT *, unnest(range(1, 8))::INT AS days_ahead FROM labels)
JOIN (SELECT city, max(date) AS latest FROM staged GROUP BY city) USING (city)
LEFT JOIN chances USING (city, days_ahead, weather_label)
