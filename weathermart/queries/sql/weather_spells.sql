WITH staged AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city, weather_label ORDER BY date))::INT AS spell
    FROM {{stage_weather_days}}
), spells AS (
    SELECT city, min(date) AS start_date, max(date) AS end_date, weather_label, count(*) AS days,
        sum(total_precip_mm::DECIMAL(18, 2))::DOUBLE AS total_precip_mm
    FROM staged
    GROUP BY city, weather_label, spell
)
SELECT spells.*, staged.weather_label AS next_label
FROM spells
LEFT JOIN staged ON staged.city = spells.city AND staged.date = spells.end_date + 1
