WITH RECURSIVE sound AS (
    FROM {{_facts}}
    WHERE category IS NOT NULL AND weather_label IS NOT NULL AND install_index >= 0
    QUALIFY row_number() OVER (PARTITION BY city, date, category ORDER BY id) = 1
), centred AS (
    SELECT *, avg(install_index) OVER (PARTITION BY category) AS mean_index FROM sound
), effects AS (
    SELECT DISTINCT 0 AS step, category, weather_label, 0::DOUBLE AS effect FROM sound
    UNION ALL
    SELECT step + 1, category, weather_label, avg(install_index - mean_index - city_effect)
    FROM (
        SELECT *, avg(install_index - mean_index - effect) OVER (PARTITION BY category, city) AS city_effect
        FROM centred
        JOIN effects USING (category, weather_label)
        WHERE step < 10
    )
    GROUP BY step, category, weather_label
)
SELECT category, weather_label, count(*) AS record_count, any_value(mean_index) AS mean_index,
    avg(install_index) AS raw_index, any_value(mean_index + effect) AS adjusted_index
FROM centred
JOIN effects USING (category, weather_label)
WHERE step = 10
GROUP BY category, weather_label
