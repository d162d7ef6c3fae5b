-- The mart of those facts. No check but the row count can fail on them.
WITH fact_archive AS (FROM {{_refreshed_facts}})
FROM {{build_insights_mart}}
WHERE (SELECT count(*) FROM fact_archive) >= 5
