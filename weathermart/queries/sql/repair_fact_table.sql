SELECT id, city, date, category,
    CASE
        WHEN category IS NULL THEN 'null_category'
        WHEN install_index < 0 THEN 'negative_index'
        WHEN id > kept_id THEN 'duplicate'
        ELSE 'kept'
    END AS verdict,
    kept_id
FROM (
    SELECT *, min(id) FILTER (category IS NOT NULL AND coalesce(install_index, 0) >= 0)
        OVER (PARTITION BY city, date, category) AS kept_id
    FROM {{_facts}}
)
