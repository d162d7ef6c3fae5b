SELECT rank_no, weather_label, category, avg_rating, avg_install_index, pct_vs_baseline, insight_label,
    coalesce(nullif(avg_rating, 0)::VARCHAR, 'N/A') AS rating_text,
    if(pct_vs_baseline > 0, '+', '') || vs_baseline AS pct_text
FROM {{_ranked_insights}}
WHERE rank_no <= 15
