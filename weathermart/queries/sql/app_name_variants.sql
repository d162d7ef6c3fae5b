SELECT app, folded_name, count(*) OVER (PARTITION BY folded_name) AS variants,
    first(app) OVER (PARTITION BY folded_name ORDER BY installs DESC NULLS LAST, app) AS main_app, installs
FROM (SELECT *, trim(regexp_replace(lower(app), '[\t-\r\x85\p{Z}]+', ' ', 'g'), ' ') AS folded_name FROM {{stage_apps}})
WHERE folded_name <> ''
QUALIFY variants > 1
