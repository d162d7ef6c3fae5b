WITH scoped_facts AS (
    SELECT *, 0 AS scope
    FROM {{_facts}}
    WHERE category IN (
        'GAME', 'VIDEO_PLAYERS', 'HEALTH_AND_FITNESS', 'SPORTS',
        'PRODUCTIVITY', 'SOCIAL', 'WEATHER', 'TRAVEL_AND_LOCAL')
)
SELECT * EXCLUDE (scope)
FROM {{_scoped_insights}}
