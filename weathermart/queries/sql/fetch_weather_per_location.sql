WITH requests AS (
    SELECT location_id, name, unnest((SELECT list(DISTINCT fetched_at::DATE) FROM weather_payloads)) AS run_date
    FROM locations
), answers AS (
    SELECT *, fetched_at::DATE AS run_date
    FROM weather_payloads
    QUALIFY row_number() OVER (PARTITION BY location_id, run_date ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT run_date, location_id, name AS city, run_date - 7 AS start_date, run_date AS end_date, payload_id,
    CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error' ELSE 'landed' END
        AS outcome,
    if(http_status < 400, length(body), NULL) AS body_chars
FROM requests
LEFT JOIN answers USING (location_id, run_date)
