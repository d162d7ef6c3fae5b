WITH totals AS (
    SELECT count(*) AS new_hours, count(DISTINCT (city, date)) AS new_days,
        (SELECT counts FROM {{_seed_counts}} AS counts) AS apps,
        ['ingest_weather', 'ingest_apps', 'transform_weather', 'transform_apps', 'load'] AS stages
    FROM {{_first_fetched_hours}}
)
SELECT 1 AS run_no, unnest(stages) AS stage, unnest(['success', 'success', 'success', 'success', 'failed']) AS status,
    unnest([new_hours, 0, new_days, 0, 0]) AS rows_processed, '' AS message, 0 AS fact_rows, 0 AS mart_rows
FROM totals
UNION ALL
SELECT 2, unnest(stages),
    unnest(['success', 'success', 'success', 'success', if(new_days * apps.categories >= 5, 'success', 'failed')]),
    unnest([0, apps.seeded, 0, apps.staged, 0]), '', new_days * apps.categories,
    (SELECT count(*) FROM {{refresh_warehouse}})
FROM totals
