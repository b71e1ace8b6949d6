SELECT playerid, recent[1].season AS last_season, recent[1].stint AS last_stint,
       recent[1].tmid AS last_tmid,
       coalesce(recent[1].eff, 0) AS eff_lag_1,
       coalesce(recent[2].eff, 0) AS eff_lag_2,
       coalesce(recent[3].eff, 0) AS eff_lag_3,
       coalesce(recent[4].eff, 0) AS eff_lag_4,
       coalesce(recent[5].eff, 0) AS eff_lag_5,
       coalesce(recent[6].eff, 0) AS eff_lag_6,
       coalesce(recent[7].eff, 0) AS eff_lag_7
FROM (
    SELECT playerid, list(m ORDER BY season DESC, stint DESC, tmid DESC) AS recent
    FROM {{player_metrics}} m WHERE rates_defined GROUP BY playerid
)
