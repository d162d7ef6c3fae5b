WITH flat AS (
    SELECT city, date, any_value(temperature_c) AS stuck_at_c,
        count(DISTINCT hour) FILTER (hour BETWEEN 0 AND 23) AS seen
    FROM {{_hours}}
    WHERE temperature_c IS NOT NULL
    GROUP BY city, date
    HAVING count(DISTINCT temperature_c) = 1 AND seen >= 12
), marked AS (
    SELECT *, lag((date + 1, stuck_at_c)) OVER (PARTITION BY city ORDER BY date) IS DISTINCT FROM (date, stuck_at_c)
        AS opens
    FROM flat
)
SELECT city, min(date) AS start_date, max(date) AS end_date, stuck_at_c, sum(seen)::BIGINT AS hours
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY date) AS run FROM marked)
GROUP BY city, stuck_at_c, run
