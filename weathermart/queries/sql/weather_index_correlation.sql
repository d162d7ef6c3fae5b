WITH sound AS (
    FROM {{_facts}}
    WHERE category IS NOT NULL AND install_index >= 0
    QUALIFY row_number() OVER (PARTITION BY city, date, category ORDER BY id) = 1
), points AS (
    SELECT category, unnest(['avg_temp_c', 'total_precip_mm']) AS measure, unnest([avg_temp_c, total_precip_mm]) AS x,
        install_index AS y
    FROM sound
), ranked AS (
    -- The rank from below minus that from above is twice the mean rank, give or take a constant.
    SELECT *, rank() OVER (series ORDER BY x) - rank() OVER (series ORDER BY x DESC) AS x_rank,
        rank() OVER (series ORDER BY y) - rank() OVER (series ORDER BY y DESC) AS y_rank
    FROM points
    WINDOW series AS (PARTITION BY category, measure, x IS NULL)
), correlated AS (
    SELECT category, measure, count(x) AS pairs, corr(x, y) AS pearson,
        corr(x_rank, y_rank) FILTER (x IS NOT NULL) AS spearman
    FROM ranked
    GROUP BY category, measure
)
SELECT category, measure, pairs, if(pairs >= 3 AND isfinite(spearman), pearson, NULL) AS pearson,
    if(pairs >= 3 AND isfinite(spearman), spearman, NULL) AS spearman
FROM correlated
