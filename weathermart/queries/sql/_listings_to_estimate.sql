-- The named listings of the latest load, and those without usable installs.
SELECT id, app, if(installs > 0, installs, NULL) AS known_installs
FROM raw_apps
WHERE app <> '' AND (known_installs IS NULL OR ingested_at::DATE = (SELECT max(ingested_at)::DATE FROM raw_apps))
