WITH history AS {{usable_stints}},
careers AS (
    SELECT *, false AS added FROM history
    UNION ALL BY NAME
    SELECT playerid, h.season + 1 AS season, tmid, lgid, true AS added,
           h.season = (SELECT max(season) FROM history) AS active
    FROM history h
    QUALIFY row_number() OVER (PARTITION BY playerid ORDER BY h.season DESC, stint, tmid) = 1
)
SELECT playerid, season, tmid, lgid, active, COLUMNS('_lag_') FROM {{lagged_careers}} WHERE added
