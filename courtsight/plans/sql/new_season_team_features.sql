WITH entries AS (SELECT DISTINCT season, tmid, lgid, season AS timeline FROM roster_teams),
team_seasons AS (
    SELECT m.* EXCLUDE (form_score), e.timeline
    FROM {{team_measures}} m JOIN entries e ON m.tmid = e.tmid AND m.season < e.season
    UNION ALL BY NAME
    SELECT * FROM entries
),
rolled AS (
    SELECT season, tmid, count(*) AS n, avg(eff_lag_1) AS form_score
    FROM {{new_season_player_features}} GROUP BY season, tmid
)
SELECT season, tmid, lgid, coalesce(n, 0) AS n_players, form_score, COLUMNS('_lag_')
FROM {{lagged_team_seasons}} t LEFT JOIN rolled USING (season, tmid)
WHERE season = timeline
