WITH cells AS {{playoff_example_cells}},
training AS (SELECT * FROM cells WHERE NOT is_holdout),
smoothing AS (
    SELECT nullif(1e-9 * max(v), 0) AS extra
    FROM (SELECT var_pop(x) AS v FROM training GROUP BY feature)
),
classes AS (
    SELECT playoff AS class, feature, count(*) AS n, avg(x) AS mean,
           var_pop(x) + (SELECT extra FROM smoothing) AS v
    FROM training GROUP BY playoff, feature
)
SELECT tmid, season, lgid, playoff,
       ln(max(yes.n) / max(other.n)) + sum(
           ln(other.v / yes.v) + ((x - other.mean) ** 2 / other.v - (x - yes.mean) ** 2 / yes.v)
       ) / 2 AS log_odds,
       (log_odds > 0)::INTEGER AS predicted
FROM cells c
LEFT JOIN classes yes ON yes.feature = c.feature AND yes.class = 1
LEFT JOIN classes other ON other.feature = c.feature AND other.class = 0
WHERE is_holdout
GROUP BY tmid, season, lgid, playoff
