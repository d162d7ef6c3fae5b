SELECT created_at::DATE AS load_date, count(*) AS row_count,
    100 * count(*) FILTER (weather_label IS NULL) / row_count AS label_null_pct,
    100 * count(*) FILTER (category IS NULL) / row_count AS category_null_pct,
    count(*) FILTER (copy_no = 2) AS duplicate_groups, count(*) FILTER (install_index < 0) AS negative_rows,
    row_count >= 5 AND label_null_pct <= 10 AND category_null_pct <= 10 AND duplicate_groups = 0 AND negative_rows = 0
        AS accepted
FROM (SELECT *, row_number() OVER (PARTITION BY created_at::DATE, city, date, category) AS copy_no FROM {{_facts}})
GROUP BY load_date
