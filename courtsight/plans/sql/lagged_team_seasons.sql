-- Adds the team lags to `team_seasons`, a table that the including statement defines.
SELECT *,
       coalesce(lag(team_score, 1) OVER w, -1) AS team_score_lag_1,
       coalesce(lag(team_score, 2) OVER w, -1) AS team_score_lag_2,
       coalesce(lag(team_score, 3) OVER w, -1) AS team_score_lag_3,
       coalesce(lag(defense, 1) OVER w, -1) AS defense_lag_1,
       coalesce(lag(defense, 2) OVER w, -1) AS defense_lag_2,
       coalesce(lag(defense, 3) OVER w, -1) AS defense_lag_3,
       coalesce(lag(offense, 1) OVER w, -1) AS offense_lag_1,
       coalesce(lag(offense, 2) OVER w, -1) AS offense_lag_2,
       coalesce(lag(offense, 3) OVER w, -1) AS offense_lag_3,
       coalesce(lag(games_ratio, 1) OVER w, -1) AS games_ratio_lag_1,
       coalesce(lag(games_ratio, 2) OVER w, -1) AS games_ratio_lag_2,
       coalesce(lag(games_ratio, 3) OVER w, -1) AS games_ratio_lag_3,
       coalesce(lag(home_ratio, 1) OVER w, -1) AS home_ratio_lag_1,
       coalesce(lag(home_ratio, 2) OVER w, -1) AS home_ratio_lag_2,
       coalesce(lag(home_ratio, 3) OVER w, -1) AS home_ratio_lag_3,
       coalesce(lag(away_ratio, 1) OVER w, -1) AS away_ratio_lag_1,
       coalesce(lag(away_ratio, 2) OVER w, -1) AS away_ratio_lag_2,
       coalesce(lag(away_ratio, 3) OVER w, -1) AS away_ratio_lag_3,
       coalesce(lag(conf_ratio, 1) OVER w, -1) AS conf_ratio_lag_1,
       coalesce(lag(conf_ratio, 2) OVER w, -1) AS conf_ratio_lag_2,
       coalesce(lag(conf_ratio, 3) OVER w, -1) AS conf_ratio_lag_3,
       coalesce(lag(progress, 1) OVER w, -1) AS progress_lag_1,
       coalesce(lag(progress, 2) OVER w, -1) AS progress_lag_2,
       coalesce(lag(progress, 3) OVER w, -1) AS progress_lag_3,
       coalesce(lag(playoff::DOUBLE, 1) OVER w, 0.5) AS playoff_lag_1,
       coalesce(lag(playoff::DOUBLE, 2) OVER w, 0.5) AS playoff_lag_2,
       coalesce(lag(playoff::DOUBLE, 3) OVER w, 0.5) AS playoff_lag_3
FROM team_seasons
WINDOW w AS (PARTITION BY tmid, timeline ORDER BY season)
