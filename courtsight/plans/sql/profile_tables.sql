WITH cells AS {{history_cells}},
distinct_rows (table_name, n_distinct_rows) AS (
    SELECT 'players', count(*) FROM (SELECT DISTINCT * FROM players)
    UNION ALL SELECT 'players_teams', count(*) FROM (SELECT DISTINCT * FROM players_teams)
    UNION ALL SELECT 'teams', count(*) FROM (SELECT DISTINCT * FROM teams)
    UNION ALL SELECT 'coaches', count(*) FROM (SELECT DISTINCT * FROM coaches)
    UNION ALL SELECT 'awards_players', count(*) FROM (SELECT DISTINCT * FROM awards_players)
    UNION ALL SELECT 'series_post', count(*) FROM (SELECT DISTINCT * FROM series_post)
    UNION ALL SELECT 'teams_post', count(*) FROM (SELECT DISTINCT * FROM teams_post)
),
commonest AS (
    SELECT table_name, column_name, if(data_type = 'string', text, NULL) AS top_text,
           number AS top_number, count(*) AS n
    FROM cells WHERE text IS NOT NULL
    GROUP BY table_name, column_name, data_type, text, number
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, number, text) = 1
),
summary AS (
    SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
           count(DISTINCT text) AS n_distinct,
           if(data_type = 'string', NULL, count(*) FILTER (number = 0)) AS n_zero,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
    FROM cells GROUP BY table_name, column_name, data_type
)
SELECT table_name, column_name, n_rows, n_rows - n_distinct_rows AS n_repeated_rows, n_null,
       n_distinct, top_text, top_number, coalesce(n, 0) AS top_count, n_zero,
       min_value, max_value, mean_value
FROM summary
JOIN distinct_rows USING (table_name)
LEFT JOIN commonest USING (table_name, column_name)
