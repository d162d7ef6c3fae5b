-- The hours that the daily runs add to the history, each run loading only the answers that it landed.
WITH landed AS (
    SELECT payload_id, location_id, name AS city, lat AS latitude, lon AS longitude, fetched_at, http_status, body
    FROM weather_payloads
    SEMI JOIN (FROM {{fetch_weather_per_location}} WHERE outcome = 'landed') USING (payload_id)
    JOIN locations USING (location_id)
)
FROM (WITH weather_payloads AS (FROM landed) FROM {{ingest_weather}})
