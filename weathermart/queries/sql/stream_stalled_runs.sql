SELECT run_id, last(stage ORDER BY completed_at, id) AS last_stage, max(completed_at) AS last_seen_at,
    count(DISTINCT stage) AS stages_seen
FROM run_log
GROUP BY run_id
HAVING NOT bool_or(stage = 'load' OR (status = 'failed' AND stage <> 'ingest_apps'))
    AND last_seen_at < (SELECT max(completed_at) FROM run_log) - INTERVAL 1 HOUR
