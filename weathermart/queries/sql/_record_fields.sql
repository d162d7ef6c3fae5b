-- The stripped text fields of the records that name an app.
WITH lines AS (
    SELECT export_id, record_id, csv_text FROM app_csv_records
    UNION ALL
    SELECT export_id, NULL, header FROM app_exports
), pieces AS (
    SELECT export_id, record_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM (SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1) AS fields FROM lines)
), cells AS (
    SELECT export_id, record_id, place, regexp_replace(
        if(field ^@ '"', replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), field),
        '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS text
    FROM pieces
), titles AS (
    SELECT export_id, text AS title, max(place) AS place FROM cells WHERE record_id IS NULL GROUP BY ALL
)
SELECT record_id, export_id,
    coalesce(max(text) FILTER (title = 'App'), '') AS app,
    coalesce(max(text) FILTER (title = 'Category'), '') AS category,
    coalesce(max(text) FILTER (title = 'Rating'), '') AS rating,
    coalesce(max(text) FILTER (title = 'Reviews'), '') AS reviews,
    coalesce(max(text) FILTER (title = 'Installs'), '') AS installs,
    coalesce(max(text) FILTER (title = 'Type'), '') AS type,
    coalesce(max(text) FILTER (title = 'Price'), '') AS price,
    coalesce(max(text) FILTER (title = 'Content Rating'), '') AS content_rating,
    coalesce(max(text) FILTER (title = 'Genres'), '') AS genres
FROM cells
JOIN titles USING (export_id, place)
WHERE record_id IS NOT NULL
GROUP BY record_id, export_id
HAVING app <> ''
