SELECT (row_number() OVER (ORDER BY pct_vs_baseline DESC, category))::INT AS rank_no,
    category, avg_rating, install_index, pct_vs_baseline
FROM {{_ranked_insights}}
WHERE weather_label = 'Sunny'
ORDER BY 1
LIMIT 10
