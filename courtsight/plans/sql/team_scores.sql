WITH rolled AS (
    SELECT season, tmid, count(*) AS n, avg(eff) AS team_score, avg(eff_lag_1) AS form_score
    FROM {{player_feature_table}} GROUP BY season, tmid
)
SELECT season, tmid, t.lgid, coalesce(n, 0) AS n_stints, team_score, form_score,
       10 * wl_ratio AS coach_score
FROM (SELECT DISTINCT season, tmid, lgid FROM teams) t
LEFT JOIN rolled USING (season, tmid)
LEFT JOIN {{last_coach}} c USING (season, tmid)
