WITH dated AS (
    SELECT *, (
        SELECT export_id FROM app_exports WHERE exported_at::DATE <= date
        ORDER BY exported_at DESC, export_id DESC LIMIT 1
    ) AS export_id
    FROM {{stage_weather_days}}
), catalogues AS (
    FROM {{_staged_listings}}
)
SELECT city, date, category, weather_label, avg_temp_c, total_precip_mm, c.* EXCLUDE (category)
FROM dated
JOIN {{_catalogue_index}} AS c USING (export_id)
