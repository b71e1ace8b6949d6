WITH scored AS (
    SELECT *, lag(won / nullif(won + lost, 0)) OVER (PARTITION BY tmid ORDER BY season) AS score
    FROM (SELECT DISTINCT * FROM teams)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lgid, season ORDER BY score DESC NULLS LAST, tmid) AS n
    FROM scored
)
SELECT season, tmid, lgid, score, n::INTEGER AS standing, if(n <= 8, 'Y', 'N') AS predicted_playoff,
       if(playoff IN ('Y', 'N'), playoff, NULL) AS playoff
FROM ranked
