SELECT app, translate(trim(category, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS category,
    if(rating BETWEEN 1 AND 5, rating, NULL) AS rating, if(reviews > 0, reviews, NULL) AS reviews,
    if(installs > 0, installs, NULL) AS installs, if(upper(type) = 'FREE' OR price = 0, 1, 0) AS is_free,
    if(isfinite(price), price, 0) AS price
FROM (
    FROM raw_apps
    WHERE app <> '' AND installs IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY installs DESC, id) = 1
)
