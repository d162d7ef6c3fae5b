SELECT category, (row_number() OVER ranking)::INT AS rank_no, app, installs,
    100 * (installs / sum(installs) OVER (PARTITION BY category)) AS share_pct,
    100 * (sum(installs) OVER ranking / sum(installs) OVER (PARTITION BY category)) AS cumulative_pct
FROM {{stage_apps}}
WHERE category IS NOT NULL AND installs IS NOT NULL
WINDOW ranking AS (PARTITION BY category ORDER BY installs DESC, reviews DESC NULLS LAST, app)
QUALIFY rank_no <= 10
