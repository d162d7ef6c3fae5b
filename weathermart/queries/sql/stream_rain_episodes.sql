WITH wet AS (
    SELECT city, date + to_hours(hour) AS stamp, max(precipitation_mm) AS amount
    FROM {{_hours}}
    WHERE hour BETWEEN 0 AND 23 AND precipitation_mm > 0 AND precipitation_mm <= 500
    GROUP BY ALL
), marked AS (
    SELECT *, stamp > lag(stamp) OVER (PARTITION BY city ORDER BY stamp) + INTERVAL 3 HOURS AS opens FROM wet
)
SELECT city, min(stamp) AS started_at, max(stamp) + INTERVAL 1 HOUR AS ended_at, count(*) AS wet_hours,
    sum(amount) AS total_mm, max(amount) AS peak_mm
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY stamp) AS episode FROM marked)
GROUP BY city, episode
