WITH counts AS (
    SELECT count(*) AS n, n - count(weather_label) AS no_label, n - count(category) AS no_category,
        count(*) FILTER (install_index < 0) AS negatives,
        (SELECT count(*) FROM (SELECT 1 FROM fact_archive GROUP BY city, date, category HAVING count(*) > 1)) AS repeats
    FROM {{_facts}}
)
SELECT
    unnest(['Minimum row count', 'weather_label null rate', 'category null rate',
        'No duplicate city+date+category', 'No negative install_index']) AS check_name,
    unnest([n >= 5, no_label * 10 <= n, no_category * 10 <= n, repeats = 0, negatives = 0]) AS passed,
    unnest([
        n || ' rows (min: 5)',
        printf('%.1f%% null (max: 10.0%%)', round_even(1000 * no_label / greatest(n, 1), 0) / 10),
        printf('%.1f%% null (max: 10.0%%)', round_even(1000 * no_category / greatest(n, 1), 0) / 10),
        repeats || ' duplicate groups found',
        negatives || ' negative values found']) AS detail
FROM counts
