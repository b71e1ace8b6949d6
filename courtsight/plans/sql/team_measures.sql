SELECT * FROM {{team_metrics}} m JOIN {{team_scores}} s USING (season, tmid, lgid)
