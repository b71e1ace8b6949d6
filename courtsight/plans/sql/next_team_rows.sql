WITH team_seasons AS (
    SELECT *, 0 AS timeline FROM {{team_measures}}
    UNION ALL BY NAME
    SELECT tmid, t.season + 1 AS season, lgid, tmid AS franchid, confid, tmname, 0 AS timeline,
           t.season = (SELECT max(season) FROM teams) AS active
    FROM teams t
    QUALIFY row_number() OVER (PARTITION BY tmid ORDER BY t.season DESC) = 1
)
SELECT tmid, season, lgid, franchid, confid, tmname, active, COLUMNS('_lag_')
FROM {{lagged_team_seasons}}
WHERE active IS NOT NULL
