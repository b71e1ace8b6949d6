WITH complete AS (SELECT * FROM players_teams WHERE COLUMNS(*) IS NOT NULL)
SELECT if(season = (SELECT max(season) FROM complete), 'holdout', 'train') AS split_name,
       season, lgid, count(*) AS n_rows, count(DISTINCT playerid) AS n_players,
       sum(points)::BIGINT AS points
FROM complete
GROUP BY season, lgid
