WITH scoped_facts AS (SELECT *, city AS scope FROM {{_facts}})
SELECT scope AS city, weather_label,
    (row_number() OVER (PARTITION BY scope, weather_label ORDER BY pct_vs_baseline DESC, category))::INT AS rank_no,
    category, record_count, avg_install_index, pct_vs_baseline
FROM {{_scoped_insights}}
QUALIFY rank_no <= 3
