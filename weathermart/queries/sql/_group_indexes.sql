-- All indexes of each group that is large enough for the mart.
SELECT weather_label, category, list(install_index) AS indexes
FROM {{_facts}}
WHERE weather_label IS NOT NULL AND category IS NOT NULL AND install_index IS NOT NULL
GROUP BY weather_label, category
HAVING count(*) >= 3
