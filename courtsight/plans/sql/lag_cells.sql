-- Every player lag as a row of its own, beside the figures of its column over the training rows.
WITH cells AS (
    SELECT playerid, season, stint, tmid, season = max(season) OVER () AS is_holdout, feature, x
    FROM {{player_feature_table}} UNPIVOT (x FOR feature IN (COLUMNS('_lag_')))
),
learned AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high,
           max(abs(x)) AS reach, quantile_cont(x, [0.25, 0.5, 0.75]) AS q
    FROM cells WHERE NOT is_holdout GROUP BY feature
)
SELECT * FROM cells LEFT JOIN learned USING (feature)
