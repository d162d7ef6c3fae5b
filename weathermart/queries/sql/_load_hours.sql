-- The hour of every row in each load, oldest load first.
SELECT ingested_at::DATE AS load_date, list(concat_ws('|', city, date, hour)) AS keys
FROM raw_weather
GROUP BY load_date
ORDER BY load_date
