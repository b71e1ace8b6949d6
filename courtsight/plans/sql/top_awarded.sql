SELECT playerid, row_number() OVER (ORDER BY count(award) DESC, playerid)::INTEGER AS place,
       count(award) AS n_awards
FROM awards_players
GROUP BY playerid
QUALIFY place <= 10
