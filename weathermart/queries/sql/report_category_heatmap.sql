SELECT category, (row_number() OVER (ORDER BY rainy_pct DESC NULLS LAST, category))::INT AS rank_no,
    * EXCLUDE (category)
FROM (
    SELECT category,
        max(pct_vs_baseline) FILTER (weather_label = 'Sunny') AS sunny_pct,
        max(pct_vs_baseline) FILTER (weather_label = 'Rainy') AS rainy_pct,
        max(pct_vs_baseline) FILTER (weather_label = 'Cloudy') AS cloudy_pct,
        max(pct_vs_baseline) FILTER (weather_label = 'Snowy') AS snowy_pct,
        max(pct_vs_baseline) FILTER (weather_label = 'Stormy') AS stormy_pct
    FROM {{build_insights_mart}}
    GROUP BY category
)
