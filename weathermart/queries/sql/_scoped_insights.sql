-- The mart of each scope in a table scoped_facts, whose rows are facts with a scope.
WITH indexed AS (
    SELECT *, (install_index * 1e8)::HUGEINT AS units FROM scoped_facts WHERE install_index IS NOT NULL
), baselines AS (
    SELECT scope, count(*)::HUGEINT AS all_facts, coalesce(nullif(sum(units), 0), all_facts * 100000000) AS all_units
    FROM indexed
    GROUP BY scope
), cells AS (
    -- m and b are the group's and the baseline's mean, times both counts.
    SELECT scope, weather_label, category, count(*) AS record_count,
        round(sum((category_avg_rating * 1e8)::HUGEINT) / (count(category_avg_rating) * 1e6)) / 100 AS avg_rating,
        round(sum(units) / (count(*) * 1e4)) / 10000 AS avg_install_index,
        sum(units) * any_value(all_facts) AS m, any_value(all_units) * count(*) AS b
    FROM indexed
    JOIN baselines USING (scope)
    WHERE weather_label IS NOT NULL AND category IS NOT NULL
    GROUP BY scope, weather_label, category
    HAVING count(*) >= 3
), compared AS (
    SELECT *, sign(m - b) * sign(b) * ((2000 * abs(m - b) + abs(b)) // (2 * abs(b))) AS tenths,
        sign(m - b) * sign(b) * ((200 * abs(m - b) + abs(b)) // (2 * abs(b))) AS whole
    FROM cells
)
SELECT weather_label, category, avg_rating, avg_install_index, record_count, tenths / 10 AS pct_vs_baseline,
    weather_label || ' days → '
        || CASE WHEN 10 * m > 11 * b THEN '+' || whole || '.0%'
            WHEN 10 * m < 9 * b THEN whole || '.0%' ELSE 'baseline' END
        || ' ' || category AS insight_label,
    scope
FROM compared
