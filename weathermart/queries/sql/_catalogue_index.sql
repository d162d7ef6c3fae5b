-- The categories of each catalogue in a table catalogues, whose rows are staged apps with an export_id.
WITH totals AS (
    SELECT export_id, category, sum((rating * 1e8)::HUGEINT) / (count(rating) * 1e5) AS rating,
        sum(installs) AS total, count(*) AS apps,
        10000 * total * sum(apps) OVER catalogue AS numerator, apps * sum(total) OVER catalogue AS denominator
    FROM catalogues
    WHERE installs IS NOT NULL
    GROUP BY export_id, category
    WINDOW catalogue AS (PARTITION BY export_id)
)
SELECT category, round(rating) / 1000 AS category_avg_rating, total::BIGINT AS category_total_installs,
    apps AS category_app_count,
    (numerator // denominator + (2 * (numerator % denominator) + numerator // denominator % 2 > denominator)::INT)
        / 10000 AS install_index,
    export_id
FROM totals
WHERE category IS NOT NULL
