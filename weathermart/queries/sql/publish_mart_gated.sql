WITH early AS (
    FROM {{_facts}} WHERE created_at < DATE '2024-01-01'
), scoped_facts AS (
    SELECT *, 1 AS scope
    FROM early
    WHERE (WITH fact_archive AS (FROM early) SELECT bool_and(passed) FROM {{check_fact_quality}})
    UNION ALL
    SELECT *, 2
    FROM {{_facts}}
    WHERE (SELECT bool_and(passed) FROM {{check_fact_quality}})
)
SELECT * EXCLUDE (scope), scope AS attempt
FROM {{_scoped_insights}}
QUALIFY scope = max(scope) OVER (PARTITION BY weather_label, category)
