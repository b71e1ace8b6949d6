WITH team_seasons AS (SELECT *, 0 AS timeline FROM {{team_measures}})
SELECT season, tmid, lgid, playoff, form_score, COLUMNS('_lag_') FROM {{lagged_team_seasons}}
