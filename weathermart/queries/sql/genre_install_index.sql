WITH apps AS (
    FROM raw_apps
    WHERE app <> '' AND installs > 0
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY installs DESC, id) = 1
)
SELECT genre, count(*) AS apps, sum(installs)::BIGINT AS total_installs,
    avg(installs) / (SELECT avg(installs) FROM apps) AS install_index,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
FROM (SELECT DISTINCT app, installs, rating, trim(unnest(split(genres, ';')), ' ') AS genre FROM apps)
WHERE genre <> ''
GROUP BY genre
