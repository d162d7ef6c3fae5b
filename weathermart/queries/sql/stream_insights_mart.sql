WITH scoped_facts AS (
    SELECT *, 0 AS scope
    FROM {{_facts}}
    WHERE category IS NOT NULL AND (install_index IS NULL OR install_index >= 0)
    QUALIFY row_number() OVER (PARTITION BY city, date, category ORDER BY created_at, id) = 1
)
SELECT * EXCLUDE (scope)
FROM {{_scoped_insights}}
