WITH widths AS (
    SELECT export_id, is_header, if(regexp_full_match(csv_text, '[\t-\r\x85\p{Z}]*') AND NOT is_header, 0,
        len(regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),')))::INT AS fields
    FROM (
        SELECT export_id, csv_text, false AS is_header FROM app_csv_records
        UNION ALL
        SELECT export_id, header, true FROM app_exports
    )
)
SELECT export_id, h.fields AS header_fields, count(*) FILTER (r.fields = 0) AS blank_records,
    count(*) FILTER (r.fields > 0 AND r.fields < h.fields) AS short_records,
    count(*) FILTER (r.fields = h.fields) AS complete_records, count(*) FILTER (r.fields > h.fields) AS long_records
FROM (FROM widths WHERE is_header) AS h
LEFT JOIN (FROM widths WHERE NOT is_header) AS r USING (export_id)
GROUP BY export_id, h.fields
