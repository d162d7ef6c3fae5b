WITH staged_hours AS (
    SELECT *, if(fetched_at::DATE = (SELECT min(fetched_at)::DATE FROM weather_payloads), 1, 2) AS run_no
    FROM {{_first_fetched_hours}}
    QUALIFY run_no = min(run_no) OVER (PARTITION BY city, date)
)
FROM {{_refreshed_facts}}
