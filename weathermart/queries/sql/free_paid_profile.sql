WITH apps AS (FROM {{stage_apps}} WHERE installs IS NOT NULL)
SELECT category, is_free, count(*) AS apps, sum(installs)::BIGINT AS total_installs,
    avg(installs) / (SELECT avg(installs) FROM apps) AS install_index, avg(price) AS avg_price,
    avg(rating) AS avg_rating, sum(rating * reviews) / sum(reviews) FILTER (rating IS NOT NULL) AS weighted_rating
FROM apps
WHERE category IS NOT NULL
GROUP BY category, is_free
