WITH complete AS (
    SELECT city, date, weather_label, avg_temp_c, total_precip_mm,
        unnest((SELECT list(c) FROM {{category_install_index}} AS c), recursive := true)
    FROM (FROM {{_facts}} QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY id) = 1)
)
SELECT city, date, category, * EXCLUDE (city, date, category)
FROM complete
ANTI JOIN fact_archive USING (city, date, category)
