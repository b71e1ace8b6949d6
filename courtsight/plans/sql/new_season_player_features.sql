WITH careers AS (
    SELECT *, false AS added FROM {{usable_stints}}
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS added
    FROM roster_players WHERE playerid IN (SELECT bioid FROM {{real_players}})
)
SELECT playerid, season, stint, tmid, lgid, COLUMNS('_lag_') FROM {{lagged_careers}} WHERE added
