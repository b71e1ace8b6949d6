SELECT table_name, column_name, count(number) AS n, avg(number) AS mean_value,
       stddev_samp(number) AS std, min(number) AS min_value, quantile_cont(number, 0.25) AS p25,
       quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75,
       max(number) AS max_value
FROM {{history_cells}}
WHERE table_name IN ('coaches', 'players_teams', 'players', 'teams') AND data_type <> 'string'
GROUP BY ALL
