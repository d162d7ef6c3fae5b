-- How many apps are seeded and staged, and how many categories they give facts.
SELECT count(*) AS seeded, count(installs) AS staged, count(DISTINCT category) FILTER (installs > 0) AS categories
FROM {{seed_app_catalogue}}
