WITH offered AS (
    SELECT id, city, date, category, weather_label, install_index, if(created_at < '2024-01-01', 1, 2) AS batch_no
    FROM {{_facts}}
)
SELECT 'days' AS target, * REPLACE (NULL::VARCHAR AS category, NULL::DOUBLE AS install_index)
FROM offered
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY batch_no, id) = 1
UNION ALL
SELECT 'facts', *
FROM offered
WHERE category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date, category ORDER BY batch_no, id) = 1
UNION ALL
SELECT 'facts_upsert', * REPLACE (2 AS batch_no)
FROM offered
WHERE category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date, category ORDER BY id DESC) = 1
