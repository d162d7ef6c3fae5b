WITH amounts AS (
    SELECT city, date, hour, max(precipitation_mm)::DECIMAL(18, 8) AS amount
    FROM {{_hours}}
    WHERE hour BETWEEN 0 AND 23 AND precipitation_mm BETWEEN 0 AND 500
    GROUP BY ALL
)
SELECT city, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS hours_seen,
    sum(amount)::DOUBLE AS total_mm
FROM (SELECT *, date + to_hours(hour // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start FROM amounts)
GROUP BY city, window_start
HAVING sum(amount) > 2
