-- Every feature of every labelled team-season as a row of its own.
SELECT season, tmid, lgid, playoff, season = max(season) OVER () AS is_holdout, feature, x
FROM (SELECT * FROM {{team_feature_table}} WHERE playoff IS NOT NULL AND form_score IS NOT NULL)
UNPIVOT (x FOR feature IN (COLUMNS('_lag_|form_score')))
