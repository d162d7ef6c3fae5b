-- The facts that a refresh builds from the seeded catalogue and from the rows of a table staged_hours.
WITH raw_weather AS (FROM staged_hours), raw_apps AS (SELECT *, 0 AS id FROM {{seed_app_catalogue}})
FROM {{_all_facts}}
