SELECT table_name, column_name, ordinal, data_type,
       count(*) - count(text) AS n_null, count(text) AS n_filled
FROM {{history_cells}}
WHERE table_name NOT IN ('series_post', 'teams_post')
GROUP BY ALL
