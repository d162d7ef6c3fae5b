WITH staged_hours AS (
    FROM {{_first_fetched_hours}}
    QUALIFY fetched_at::DATE = min(fetched_at::DATE) OVER (PARTITION BY city, date)
)
FROM {{_refreshed_mart}}
