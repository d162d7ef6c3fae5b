-- Each distinct payload with its arrays as text and the reason, if any, to reject it.
WITH documents AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM weather_payloads)
), arrays AS (
    SELECT * EXCLUDE (doc), json_type(doc) AS kind,
        if(json_type(doc, '$.hourly.time') = 'ARRAY', doc ->> '$.hourly.time[*]', []) AS times,
        if(json_type(doc, '$.hourly.temperature_2m') = 'ARRAY', doc ->> '$.hourly.temperature_2m[*]', [NULL]) AS temps,
        if(json_type(doc, '$.hourly.precipitation') = 'ARRAY', doc ->> '$.hourly.precipitation[*]', [NULL]) AS rains,
        if(json_type(doc, '$.hourly.windspeed_10m') = 'ARRAY', doc ->> '$.hourly.windspeed_10m[*]', [NULL]) AS winds,
        if(json_type(doc, '$.hourly.cloudcover') = 'ARRAY', doc ->> '$.hourly.cloudcover[*]', [NULL]) AS clouds,
        if(json_type(doc, '$.hourly.weathercode') = 'ARRAY', doc ->> '$.hourly.weathercode[*]', [NULL]) AS codes
    FROM documents
), timed AS (
    SELECT *, [
        if(regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?'),
           try_strptime(t[:16], '%Y-%m-%dT%H:%M'), NULL)
        FOR t IN times] AS stamps
    FROM arrays
)
SELECT *, CASE
    WHEN http_status IS NULL THEN 'no_response'
    WHEN http_status >= 400 THEN 'http_error'
    WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN list_count(stamps) < len(times) THEN 'bad_time'
    WHEN least(len(temps), len(rains), len(winds), len(clouds), len(codes)) < len(times) THEN 'short_array'
    END AS reason
FROM timed
