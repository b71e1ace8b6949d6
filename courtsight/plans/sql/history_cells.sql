-- Every cell of the history tables as text, with the type of its column. NaN counts as null.
WITH cells AS (
    SELECT 'players' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM players)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'players_teams' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM players_teams)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'teams' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM teams)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'coaches' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM coaches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'awards_players' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM awards_players)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'series_post' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM series_post)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'teams_post' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM teams_post)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(c.data_type) END AS data_type,
       if(c.data_type = 'DOUBLE' AND isnan(try_cast(cell AS DOUBLE)), NULL, cell) AS text,
       if(c.data_type = 'VARCHAR', NULL, try_cast(text AS DOUBLE)) AS number
FROM cells JOIN information_schema.columns c USING (table_name, column_name)
