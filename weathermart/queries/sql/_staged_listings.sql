-- The apps of each export, cleaned as in staging. The record id stands in for the name, to keep exports apart.
WITH listings AS (FROM {{_first_listings}})
SELECT staged.* REPLACE (listings.app AS app), export_id, export_no
FROM (
    WITH raw_apps AS (SELECT * REPLACE (record_id::VARCHAR AS app), record_id AS id FROM listings)
    FROM {{stage_apps}}
) AS staged
JOIN listings ON staged.app = listings.record_id::VARCHAR
