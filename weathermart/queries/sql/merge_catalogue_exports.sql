SELECT * EXCLUDE (export_no)
FROM (FROM {{stage_apps}} UNION ALL BY NAME FROM {{_staged_listings}})
QUALIFY row_number() OVER (PARTITION BY app ORDER BY export_no DESC NULLS LAST) = 1
