WITH entrants AS (
    SELECT DISTINCT season, tmid, lgid, homew / (homew + homel) AS h, awayw / (awayw + awayl) AS a
    FROM teams WHERE homew + homel <> 0 AND awayw + awayl <> 0
),
wins AS (
    SELECT t.season, t.tmid, t.lgid, count(*) AS n_opponents,
           sum(coalesce(t.h / nullif(t.h + u.a, 0), 0.5)
               + 1 - coalesce(u.h / nullif(u.h + t.a, 0), 0.5)) AS team_wins
    FROM entrants t JOIN entrants u ON t.lgid = u.lgid AND t.season = u.season AND t.tmid <> u.tmid
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY lgid, season ORDER BY round(team_wins, 6) DESC, tmid)
          ::INTEGER AS standing
FROM wins
