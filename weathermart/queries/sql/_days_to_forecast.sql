-- The city-days of the holdout that have a temperature, as has the date before.
WITH temperatures AS (
    SELECT city, date, avg(temperature_c) AS temp_c FROM {{_hours}} WHERE temperature_c BETWEEN -60 AND 60 GROUP BY ALL
)
SELECT today.city, today.date, today.temp_c AS actual_c, eve.temp_c AS previous_c
FROM temperatures AS today
JOIN temperatures AS eve ON eve.city = today.city AND eve.date = today.date - 1
WHERE today.date > (SELECT max(date) - 14 FROM raw_weather)
