SELECT season, tmid, count(*) AS n_stints, avg(eff) AS team_score
FROM {{usable_stints}}
GROUP BY season, tmid
