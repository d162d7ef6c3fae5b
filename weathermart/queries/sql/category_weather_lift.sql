WITH sound AS (
    FROM {{_facts}}
    WHERE category IS NOT NULL AND install_index >= 0
    QUALIFY row_number() OVER (PARTITION BY city, date, category ORDER BY id) = 1
)
SELECT category, weather_label, count(*) AS record_count, avg(install_index) AS avg_install_index, category_baseline,
    stddev_samp(install_index) / sqrt(count(*)) AS std_error,
    100 * avg(install_index) / nullif(category_baseline, 0) AS pct_of_baseline
FROM sound
JOIN (SELECT category, avg(install_index) AS category_baseline FROM sound GROUP BY category) USING (category)
WHERE weather_label IS NOT NULL
GROUP BY category, weather_label, category_baseline
HAVING count(*) >= 3
