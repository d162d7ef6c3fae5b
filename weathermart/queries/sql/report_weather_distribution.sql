SELECT city, weather_label,
    (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, weather_label))::INT AS rank_no,
    count(*) AS days, round(sum((avg_temp_c * 100)::HUGEINT) / (count(avg_temp_c) * 10)) / 10 AS avg_temp_c,
    round(sum((total_precip_mm * 100)::HUGEINT) / count(total_precip_mm)) / 100 AS avg_precip_mm
FROM {{stage_weather_days}}
GROUP BY city, weather_label
