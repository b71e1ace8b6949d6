SELECT season, tmid, lgid, form_score, form_rank,
       if(form_rank <= 8, 'Y', 'N') AS predicted_playoff,
       CASE playoff WHEN 1 THEN 'Y' WHEN 0 THEN 'N' END AS playoff
FROM (
    SELECT *, rank() OVER (PARTITION BY lgid, season ORDER BY round(form_score, 6) DESC)::INTEGER
              AS form_rank
    FROM {{team_measures}} WHERE n_stints > 0
)
