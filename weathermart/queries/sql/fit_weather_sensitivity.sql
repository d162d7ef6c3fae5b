-- By the Frisch-Waugh theorem: take temperature out of both other columns, then regress what is left.
WITH sound AS (
    SELECT category, avg_temp_c AS t, total_precip_mm AS p, install_index AS y
    FROM {{_facts}}
    WHERE category IS NOT NULL AND t IS NOT NULL AND p IS NOT NULL AND y >= 0
    QUALIFY row_number() OVER (PARTITION BY city, date, category ORDER BY id) = 1
), leftovers AS (
    SELECT *, p - regr_slope(p, t) OVER same * t AS p_left, y - regr_slope(y, t) OVER same * t AS y_left
    FROM sound
    WINDOW same AS (PARTITION BY category)
    QUALIFY min(t) OVER same < max(t) OVER same AND min(p) OVER same < max(p) OVER same
), fits AS (
    SELECT category, regr_slope(y_left, p_left) AS per_mm, regr_slope(y, t) - per_mm * regr_slope(p, t) AS per_degree,
        avg(y) - per_degree * avg(t) - per_mm * avg(p) AS intercept
    FROM leftovers
    GROUP BY category
    HAVING count(*) >= 3 AND var_pop(p_left) > 1e-12 * var_pop(p)
)
SELECT category, count(*) AS record_count, intercept, per_degree, per_mm,
    sqrt(avg((y - intercept - per_degree * t - per_mm * p) ** 2)) AS rmse
FROM sound
LEFT JOIN fits USING (category)
GROUP BY ALL
