WITH scoped_facts AS (SELECT *, 0 AS scope FROM {{_facts}})
SELECT * EXCLUDE (scope)
FROM {{_scoped_insights}}
