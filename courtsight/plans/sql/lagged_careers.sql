-- Adds the player lags to `careers`, a table that the including statement defines.
SELECT *,
       coalesce(lag(fg_pct, 1) OVER w, 0) AS fg_pct_lag_1,
       coalesce(lag(fg_pct, 2) OVER w, 0) AS fg_pct_lag_2,
       coalesce(lag(fg_pct, 3) OVER w, 0) AS fg_pct_lag_3,
       coalesce(lag(fg_pct, 4) OVER w, 0) AS fg_pct_lag_4,
       coalesce(lag(fg_pct, 5) OVER w, 0) AS fg_pct_lag_5,
       coalesce(lag(fg_pct, 6) OVER w, 0) AS fg_pct_lag_6,
       coalesce(lag(fg_pct, 7) OVER w, 0) AS fg_pct_lag_7,
       coalesce(lag(ft_pct, 1) OVER w, 0) AS ft_pct_lag_1,
       coalesce(lag(ft_pct, 2) OVER w, 0) AS ft_pct_lag_2,
       coalesce(lag(ft_pct, 3) OVER w, 0) AS ft_pct_lag_3,
       coalesce(lag(ft_pct, 4) OVER w, 0) AS ft_pct_lag_4,
       coalesce(lag(ft_pct, 5) OVER w, 0) AS ft_pct_lag_5,
       coalesce(lag(ft_pct, 6) OVER w, 0) AS ft_pct_lag_6,
       coalesce(lag(ft_pct, 7) OVER w, 0) AS ft_pct_lag_7,
       coalesce(lag(ppg, 1) OVER w, 0) AS ppg_lag_1,
       coalesce(lag(ppg, 2) OVER w, 0) AS ppg_lag_2,
       coalesce(lag(ppg, 3) OVER w, 0) AS ppg_lag_3,
       coalesce(lag(ppg, 4) OVER w, 0) AS ppg_lag_4,
       coalesce(lag(ppg, 5) OVER w, 0) AS ppg_lag_5,
       coalesce(lag(ppg, 6) OVER w, 0) AS ppg_lag_6,
       coalesce(lag(ppg, 7) OVER w, 0) AS ppg_lag_7,
       coalesce(lag(eff, 1) OVER w, 0) AS eff_lag_1,
       coalesce(lag(eff, 2) OVER w, 0) AS eff_lag_2,
       coalesce(lag(eff, 3) OVER w, 0) AS eff_lag_3,
       coalesce(lag(eff, 4) OVER w, 0) AS eff_lag_4,
       coalesce(lag(eff, 5) OVER w, 0) AS eff_lag_5,
       coalesce(lag(eff, 6) OVER w, 0) AS eff_lag_6,
       coalesce(lag(eff, 7) OVER w, 0) AS eff_lag_7,
       coalesce(lag(dpr, 1) OVER w, 0) AS dpr_lag_1,
       coalesce(lag(dpr, 2) OVER w, 0) AS dpr_lag_2,
       coalesce(lag(dpr, 3) OVER w, 0) AS dpr_lag_3,
       coalesce(lag(dpr, 4) OVER w, 0) AS dpr_lag_4,
       coalesce(lag(dpr, 5) OVER w, 0) AS dpr_lag_5,
       coalesce(lag(dpr, 6) OVER w, 0) AS dpr_lag_6,
       coalesce(lag(dpr, 7) OVER w, 0) AS dpr_lag_7
FROM careers
WINDOW w AS (PARTITION BY playerid ORDER BY season, stint, tmid, added)
