-- Every city with every other one within 50 km, by the haversine formula.
WITH cities AS (
    SELECT name, radians(arg_min(lat, location_id)) AS lat, radians(arg_min(lon, location_id)) AS lon
    FROM locations
    GROUP BY name
)
SELECT a.name AS city, b.name AS neighbour
FROM cities AS a
JOIN cities AS b ON a.name <> b.name
    AND sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2 <= sin(25 / 6371) ** 2
