SELECT stage, completed_at::DATE AS run_date, count(*) AS executions,
    quantile_cont(duration, 0.5) AS median_seconds, quantile_cont(duration, 0.95) AS p95_seconds,
    max(duration) AS max_seconds, sum(coalesce(rows_processed, 0)) / nullif(sum(duration), 0) AS rows_per_second
FROM (
    SELECT DISTINCT * EXCLUDE (id), date_diff('microsecond', started_at, completed_at) / 1e6 AS duration
    FROM run_log
    WHERE status = 'success' AND started_at <= completed_at
)
GROUP BY stage, run_date
