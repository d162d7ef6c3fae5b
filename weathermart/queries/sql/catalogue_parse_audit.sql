WITH fields AS (
    SELECT f.export_id,
        unnest(['Rating', 'Reviews', 'Installs', 'Price']) AS field_name,
        unnest([f.rating, f.reviews, f.installs, f.price]) AS text,
        unnest([t.rating IS NULL, t.reviews IS NULL, t.installs IS NULL,
            t.price = 0 AND try_cast(replace(f.price, '$', '') AS DOUBLE) IS DISTINCT FROM 0]) AS is_lost
    FROM {{_record_fields}} AS f
    JOIN {{type_catalogue_records}} AS t USING (record_id)
)
SELECT export_id, field_name, count(*) FILTER (text = '') AS empty_values,
    count(*) FILTER (text <> '' AND is_lost) AS lost_values,
    count(*) FILTER (NOT is_lost AND field_name IN ('Reviews', 'Installs')
        AND NOT regexp_full_match(text, '[0-9,]*\+?')) AS distorted_values,
    count(*) - empty_values - lost_values - distorted_values AS clean_values
FROM fields
GROUP BY export_id, field_name
