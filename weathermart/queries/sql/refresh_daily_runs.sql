WITH added AS (
    SELECT fetched_at::DATE AS run_date,
        row_number() OVER (PARTITION BY city, date ORDER BY fetched_at) = 1 AS opens_day
    FROM {{_first_fetched_hours}}
), runs AS (
    SELECT run_date, count(opens_day) AS new_hours, count(*) FILTER (opens_day) AS new_days,
        sum(new_days) OVER (ORDER BY run_date) AS all_days, row_number() OVER (ORDER BY run_date) = 1 AS is_first,
        (SELECT counts FROM {{_seed_counts}} AS counts) AS apps
    FROM (SELECT DISTINCT fetched_at::DATE AS run_date FROM weather_payloads)
    LEFT JOIN added USING (run_date)
    GROUP BY run_date
)
SELECT run_date, unnest(['ingest_weather', 'ingest_apps', 'transform_weather', 'transform_apps', 'load']) AS stage,
    strftime(run_date, '%Y%m%d') AS run_id,
    unnest(['success', 'success', 'success', 'success', if(all_days * apps.categories >= 5, 'success', 'failed')])
        AS status,
    unnest([new_hours, if(is_first, apps.seeded, 0), new_days, if(is_first, apps.staged, 0), 0]) AS rows_processed
FROM runs
