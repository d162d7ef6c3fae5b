WITH results AS (
    SELECT min(id) AS id, stage, status, completed_at
    FROM run_log
    WHERE status IN ('success', 'failed')
    GROUP BY run_id, stage, status, completed_at
), streaks AS (
    SELECT *, lead(completed_at) OVER in_stage AS next_at,
        row_number() OVER in_stage - row_number() OVER (PARTITION BY stage, status ORDER BY completed_at, id) AS streak
    FROM results
    WINDOW in_stage AS (PARTITION BY stage ORDER BY completed_at, id)
)
SELECT first(id ORDER BY completed_at, id) AS first_id, stage, count(*) AS failures,
    min(completed_at) AS first_failed_at, max(completed_at) AS last_failed_at,
    last(next_at ORDER BY completed_at, id) AS recovered_at
FROM streaks
WHERE status = 'failed'
GROUP BY stage, streak
HAVING count(*) >= 2
