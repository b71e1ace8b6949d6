WITH games AS (
    SELECT *, CASE WHEN isfinite(p_team1) THEN p_team1 END AS p
    FROM (SELECT DISTINCT * FROM fixtures) WHERE team1 <> team2
), credits AS (
    SELECT season, lgid, team1 AS tmid, p AS credit FROM games
    UNION ALL SELECT season, lgid, team2, 1 - p FROM games
)
SELECT season, lgid, tmid, count(*) AS n_games, count(credit) AS n_scored, sum(credit) AS team_wins,
       CASE WHEN n_scored > 0 THEN rank() OVER (
           PARTITION BY season, lgid ORDER BY round(sum(credit), 6) DESC NULLS LAST
       )::INTEGER END AS wins_rank,
       CASE WHEN wins_rank <= 8 THEN 'Y' WHEN wins_rank > 8 THEN 'N' END AS predicted_playoff
FROM credits GROUP BY season, lgid, tmid
