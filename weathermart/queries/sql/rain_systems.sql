WITH RECURSIVE rainy AS (
    SELECT city, date, row_number() OVER (ORDER BY date, city) AS node FROM {{stage_weather_days}} WHERE is_rainy = 1
), links AS (
    SELECT a.node, b.node AS linked
    FROM rainy AS a
    JOIN rainy AS b ON a.city = b.city AND abs(a.date - b.date) = 1
    UNION ALL
    SELECT a.node, b.node
    FROM rainy AS a
    JOIN {{_neighbours}} AS near USING (city)
    JOIN rainy AS b ON b.city = near.neighbour AND b.date = a.date
), reached AS (
    SELECT node, node AS origin FROM rainy ANTI JOIN (FROM links WHERE linked < node) USING (node)
    UNION
    SELECT linked, origin FROM reached JOIN links USING (node)
)
SELECT city, date, arg_min(date, node) OVER same AS system_date, arg_min(city, node) OVER same AS system_city,
    count(*) OVER same AS system_city_days, count(DISTINCT city) OVER same AS system_cities,
    max(date) OVER same AS system_end
FROM rainy
JOIN (SELECT node, min(origin) AS origin FROM reached GROUP BY node) USING (node)
WINDOW same AS (PARTITION BY origin)
