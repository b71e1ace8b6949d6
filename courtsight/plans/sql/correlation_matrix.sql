WITH cells AS MATERIALIZED (
    SELECT 'players_teams' AS table_name, *
    FROM (SELECT row_number() OVER () AS line, COLUMNS(* EXCLUDE (playerid, tmid, lgid))::DOUBLE
          FROM players_teams)
    UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (line))))
    UNION ALL
    SELECT 'players', *
    FROM (SELECT row_number() OVER () AS line, COLUMNS('season|height|weight')::DOUBLE FROM players)
    UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (line))))
),
covered AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('players_teams', 'players') AND data_type <> 'VARCHAR'
),
measured AS (
    SELECT table_name, a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS pearson
    FROM cells a JOIN cells b USING (table_name, line)
    WHERE NOT isnan(a.x) AND NOT isnan(b.x)
    GROUP BY ALL
)
SELECT table_name, column_a, column_b, coalesce(n, 0) AS n, pearson
FROM (SELECT table_name, a.column_name AS column_a, b.column_name AS column_b
      FROM covered a JOIN covered b USING (table_name))
LEFT JOIN measured USING (table_name, column_a, column_b)
