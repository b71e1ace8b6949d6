SELECT tmid, season, avg(w / nullif(w + l, 0)) AS wl_ratio
FROM teams_post
GROUP BY tmid, season
HAVING wl_ratio IS DISTINCT FROM 0
