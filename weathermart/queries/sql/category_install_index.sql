WITH catalogues AS (SELECT *, 0 AS export_id FROM {{stage_apps}})
SELECT * EXCLUDE (export_id)
FROM {{_catalogue_index}}
