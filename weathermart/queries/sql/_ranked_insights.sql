-- The mart by distance from the baseline, with the index at three places.
SELECT *, (row_number() OVER (ORDER BY abs(pct_vs_baseline) DESC, weather_label, category))::INT AS rank_no,
    round(avg_install_index::DECIMAL(18, 4), 3)::DOUBLE AS install_index,
    pct_vs_baseline::DECIMAL(18, 1) || '%' AS vs_baseline
FROM {{build_insights_mart}}
