WITH used AS (
    SELECT *, status = 'failed' AND stage <> 'ingest_apps' AS is_fatal
    FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, stage ORDER BY completed_at DESC, id DESC) = 1
)
SELECT run_id,
    CASE
        WHEN bool_or(is_fatal) THEN 'failed'
        WHEN bool_or(stage = 'load' AND status = 'success') THEN 'success'
        ELSE 'incomplete'
    END AS outcome,
    count(*) AS stages, sum(coalesce(rows_processed, 0))::BIGINT AS total_rows,
    min(started_at) AS started_at, max(completed_at) AS completed_at,
    first(stage ORDER BY used.completed_at, id) FILTER (is_fatal) AS failed_stage,
    first(message ORDER BY used.completed_at, id) FILTER (is_fatal) AS message
FROM used
GROUP BY run_id
