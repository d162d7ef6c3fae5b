SELECT payload_id, city, fetched_at, reason
FROM {{_parsed_payloads}}
WHERE reason IS NOT NULL
