-- The first record of each app in each export, with the export's place in time.
SELECT *
FROM {{type_catalogue_records}}
JOIN (
    SELECT export_id, exported_at, row_number() OVER later AS export_no, lead(exported_at) OVER later AS next_at
    FROM app_exports
    WINDOW later AS (ORDER BY exported_at, export_id)
) USING (export_id)
QUALIFY row_number() OVER (PARTITION BY export_id, app ORDER BY record_id) = 1
