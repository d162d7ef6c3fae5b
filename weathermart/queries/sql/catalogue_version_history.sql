WITH runs AS (
    SELECT *,
        export_no - row_number() OVER (PARTITION BY app, category, rating, installs, type, price ORDER BY export_no)
            AS run
    FROM {{_first_listings}}
)
SELECT app, (row_number() OVER (PARTITION BY app ORDER BY min(export_no)))::INT AS version_no,
    category, rating, installs, type, price, min(exported_at) AS valid_from,
    last(next_at ORDER BY export_no) AS valid_to, valid_to IS NULL AS is_current
FROM runs
GROUP BY app, category, rating, installs, type, price, run
