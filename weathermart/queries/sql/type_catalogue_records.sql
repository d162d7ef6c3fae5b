WITH numbers AS (
    SELECT *, try_cast(rating AS DOUBLE) AS stars,
        try_cast(regexp_replace(replace(price, '$', ''), '^\p{Z}+|\p{Z}+$', '', 'g') AS DOUBLE) AS amount
    FROM {{_record_fields}}
)
SELECT record_id, export_id, app, upper(category) AS category, if(stars BETWEEN 1 AND 5, stars, NULL) AS rating,
    try_cast(regexp_replace(reviews, '\D', '', 'g') AS BIGINT) AS reviews,
    try_cast(regexp_replace(installs, '\D', '', 'g') AS BIGINT) AS installs,
    type, if(isfinite(amount), amount, 0) AS price, content_rating, genres
FROM numbers
