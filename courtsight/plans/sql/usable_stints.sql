SELECT playerid, season, stint, tmid, lgid, birthyear, numawards, fg_pct, ft_pct, ppg, eff, dpr
FROM {{player_metrics}} m JOIN {{real_players}} p ON playerid = bioid
WHERE rates_defined
