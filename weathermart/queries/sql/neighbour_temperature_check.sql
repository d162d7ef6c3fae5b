WITH temperatures AS (
    SELECT city, date, avg(temperature_c) AS temp_c FROM {{_hours}} WHERE temperature_c BETWEEN -60 AND 60 GROUP BY ALL
)
SELECT own.city, own.date, own.temp_c, count(*) AS neighbours, median(other.temp_c) AS neighbour_temp_c,
    round(abs(own.temp_c - median(other.temp_c)), 6) > 8 AS suspect
FROM temperatures AS own
JOIN {{_neighbours}} AS near USING (city)
JOIN temperatures AS other ON other.city = near.neighbour AND other.date = own.date
GROUP BY own.city, own.date, own.temp_c
HAVING count(*) >= 2
