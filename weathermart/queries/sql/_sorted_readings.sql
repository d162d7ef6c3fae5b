-- All values of each date and measure in order, from which any exact quantile can be read.
SELECT date, measure, list(value ORDER BY value) AS ordered
FROM (
    UNPIVOT {{_hours}} ON temperature_c, precipitation_mm, windspeed_kmh, cloudcover_pct INTO NAME measure VALUE value
)
GROUP BY date, measure
