-- The staged days that follow another one, and whether each is in the holdout.
WITH staged AS (FROM {{stage_weather_days}})
SELECT city, date, is_rainy, date > (SELECT max(date) - 14 FROM raw_weather) AS is_test
FROM staged
SEMI JOIN (SELECT city, date + 1 AS date FROM staged) USING (city, date)
