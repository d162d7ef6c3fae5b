-- The named listings of the latest load, and those without a category.
SELECT id, app,
    nullif(translate(trim(category, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
        AS known_category
FROM raw_apps
WHERE app <> '' AND (known_category IS NULL OR ingested_at::DATE = (SELECT max(ingested_at)::DATE FROM raw_apps))
