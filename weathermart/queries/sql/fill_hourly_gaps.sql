WITH firsts AS (
    SELECT city, date + to_hours(hour) AS stamp, temperature_c
    FROM {{_hours}}
    WHERE hour BETWEEN 0 AND 23
    QUALIFY row_number() OVER (PARTITION BY city, date, hour ORDER BY id) = 1
), gaps AS (
    SELECT city, stamp, temperature_c::DECIMAL(12, 8) AS from_c, lead(temperature_c::DECIMAL(12, 8)) OVER later AS to_c,
        date_diff('hour', stamp, lead(stamp) OVER later)::INT AS span
    FROM firsts
    WHERE temperature_c BETWEEN -60 AND 60
    WINDOW later AS (PARTITION BY city ORDER BY stamp)
)
SELECT city, (stamp + to_hours(step))::DATE AS date, hour(stamp + to_hours(step))::INT AS hour,
    round(((from_c * span + (to_c - from_c) * step) * 100000000)::HUGEINT / (span * 10000)) / 10000 AS temperature_c,
    span - 1 AS gap_hours
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps WHERE span BETWEEN 2 AND 6)
