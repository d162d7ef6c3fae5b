SELECT rank_no, weather_label, category, avg_rating, install_index, vs_baseline, insight_label
FROM {{_ranked_insights}}
WHERE rank_no <= 20
