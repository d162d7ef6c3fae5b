WITH scoped_facts AS (SELECT *, if(created_at < DATE '2024-01-01', 1, 2) AS scope FROM {{_facts}})
SELECT * EXCLUDE (scope), scope AS refresh_no
FROM {{_scoped_insights}}
QUALIFY scope = max(scope) OVER (PARTITION BY weather_label, category)
