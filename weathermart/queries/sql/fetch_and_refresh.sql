WITH runs AS (
    SELECT run_date, count(*) FILTER (outcome = 'landed') AS sites_landed
    FROM {{fetch_weather_per_location}}
    GROUP BY run_date
), added AS (
    SELECT *, ingested_at::DATE AS staged_on FROM {{_landed_hours}}
), staged_hours AS (
    -- A day is frozen by the first run that sees it, and the history is there for the first run.
    FROM (FROM added UNION ALL BY NAME SELECT *, (SELECT min(run_date) FROM runs) AS staged_on FROM raw_weather)
    QUALIFY staged_on = min(staged_on) OVER (PARTITION BY city, date)
), staged AS (
    SELECT DISTINCT city, date, staged_on FROM staged_hours
), scoped_facts AS (
    SELECT *, run_date AS scope
    FROM {{_refreshed_facts}}
    JOIN staged USING (city, date)
    JOIN runs ON staged_on <= run_date
    QUALIFY count(*) OVER (PARTITION BY run_date) >= 5
)
SELECT run_date, mart.* EXCLUDE (scope), sites_landed,
    (SELECT count(*) FROM added WHERE staged_on = run_date) AS hours_added,
    (SELECT count(*) FROM staged WHERE staged_on = run_date) AS days_staged
FROM {{_scoped_insights}} AS mart
JOIN runs ON scope = run_date
