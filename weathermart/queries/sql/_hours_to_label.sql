-- The hours of the holdout, and those whose code gives no label.
SELECT id, CASE
    WHEN weathercode = 0 THEN 'Sunny'
    WHEN weathercode BETWEEN 1 AND 3 THEN 'Partly Cloudy'
    WHEN weathercode BETWEEN 45 AND 49 THEN 'Foggy'
    WHEN weathercode BETWEEN 51 AND 67 OR weathercode BETWEEN 80 AND 82 THEN 'Rainy'
    WHEN weathercode BETWEEN 71 AND 77 OR weathercode BETWEEN 85 AND 86 THEN 'Snowy'
    WHEN weathercode BETWEEN 95 AND 99 THEN 'Stormy'
    END AS known_label
FROM raw_weather
WHERE known_label IS NULL OR date > (SELECT max(date) - 7 FROM raw_weather)
