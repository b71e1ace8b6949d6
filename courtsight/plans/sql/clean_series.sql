WITH codes AS {{team_codes}}
SELECT lgidwinner AS lgid, season, series, rnd,
       dense_rank() OVER (ORDER BY series) - 1 AS series_code,
       a.code AS winner_code, b.code AS loser_code,
       w / nullif(w + l, 0) AS win_share, l / nullif(w + l, 0) AS loss_share
FROM (SELECT DISTINCT * FROM series_post) s
LEFT JOIN codes a ON tmidwinner = a.tmid
LEFT JOIN codes b ON tmidloser = b.tmid
