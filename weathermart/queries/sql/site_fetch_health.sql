WITH outcomes AS (
    SELECT *, coalesce(reason, if(len(times) > 0, 'loaded', 'empty')) AS outcome FROM {{_parsed_payloads}}
)
SELECT location_id, name AS city, count(*) FILTER (outcome = 'loaded') AS loaded_payloads,
    count(*) FILTER (outcome = 'empty') AS empty_payloads, count(reason) AS rejected_payloads,
    max(fetched_at) FILTER (outcome = 'loaded') AS last_loaded_at,
    coalesce(last(outcome ORDER BY fetched_at, payload_id), 'never_fetched') AS last_outcome
FROM locations
LEFT JOIN outcomes USING (location_id)
GROUP BY location_id, name
