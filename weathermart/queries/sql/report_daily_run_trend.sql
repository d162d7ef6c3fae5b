SELECT completed_at::DATE AS run_date, (row_number() OVER (ORDER BY run_date DESC))::INT AS rank_no,
    count(*) AS stage_runs, sum(rows_processed)::BIGINT AS total_rows,
    count(*) FILTER (status = 'success') AS successful_stages, count(*) FILTER (status = 'failed') AS failed_stages
FROM run_log
GROUP BY run_date
