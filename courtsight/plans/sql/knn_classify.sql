WITH cells AS {{standardized_team_cells}},
distances AS (
    SELECT q.tmid, r.season AS other_season, r.tmid AS other_team, r.playoff AS vote,
           sqrt(sum((q.x - r.x) ** 2)) AS euclidean, sum(abs(q.x - r.x)) AS manhattan,
           max(abs(q.x - r.x)) AS chebyshev
    FROM cells q JOIN cells r USING (lgid, feature)
    WHERE q.is_holdout AND NOT r.is_holdout
    GROUP BY ALL
),
nearest AS (
    SELECT * FROM distances UNPIVOT (distance FOR metric IN (euclidean, manhattan, chebyshev))
    QUALIFY row_number() OVER (PARTITION BY metric, tmid
                               ORDER BY round(distance, 9), other_season, other_team) <= 5
),
asked AS (
    SELECT DISTINCT unnest(['euclidean', 'manhattan', 'chebyshev']) AS metric,
           tmid, season, lgid, playoff
    FROM cells WHERE is_holdout
)
SELECT metric, tmid, season, lgid, playoff, count(vote)::INTEGER AS n_neighbors,
       avg(vote) AS vote_share,
       coalesce(avg(vote) FILTER (round(distance, 9) = 0),
                sum(vote / distance) / sum(1 / distance)) AS weighted_share,
       (vote_share > 0.5)::INTEGER AS predicted
FROM asked LEFT JOIN nearest USING (metric, tmid)
GROUP BY metric, tmid, season, lgid, playoff
