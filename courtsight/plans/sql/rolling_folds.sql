WITH labelled AS (SELECT season, eff FROM {{usable_stints}} WHERE eff IS NOT NULL),
examples AS (SELECT * FROM labelled WHERE season < (SELECT max(season) FROM labelled)),
folds AS (
    SELECT width::INTEGER AS width,
           unnest(generate_series(0, (SELECT max(season) FROM examples) - width))::INTEGER
           AS start_season
    FROM generate_series(3, 7) w (width)
),
uses AS (
    SELECT *, start_season + width AS test_season
    FROM folds JOIN examples ON season BETWEEN start_season AND start_season + width
)
SELECT width, start_season, test_season,
       count(*) FILTER (season < test_season) AS n_train,
       count(*) FILTER (season = test_season) AS n_test,
       avg(eff) FILTER (season < test_season) AS train_mean_eff,
       avg(eff) FILTER (season = test_season) AS test_mean_eff
FROM uses
GROUP BY ALL
HAVING n_train > 0 AND n_test > 0
