SELECT playerid, season, stint, tmid, lgid,
       (points + rebounds + assists + steals + blocks - (fgattempted - fgmade)
        - (ftattempted - ftmade) - turnovers) / nullif(gp, 0) AS eff,
       100 - 100 * (drebounds + steals + blocks - pf - turnovers - points) / nullif(gp, 0) AS dpr,
       100 * fgmade / nullif(fgattempted, 0) AS fg_pct,
       100 * ftmade / nullif(ftattempted, 0) AS ft_pct,
       points / nullif(gp, 0) AS ppg,
       fg_pct + ft_pct + ppg IS NOT NULL AS rates_defined
FROM (SELECT DISTINCT * FROM players_teams)
