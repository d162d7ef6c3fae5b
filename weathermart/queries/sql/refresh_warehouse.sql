WITH staged_hours AS (FROM {{_first_fetched_hours}})
FROM {{_refreshed_mart}}
