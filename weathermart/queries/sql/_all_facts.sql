-- A fact for every staged day and category.
SELECT city, date, figures.category, weather_label, avg_temp_c, total_precip_mm, figures.* EXCLUDE (category)
FROM (SELECT *, unnest((SELECT list(c) FROM {{category_install_index}} AS c)) AS figures FROM {{stage_weather_days}})
