WITH features AS {{player_feature_table}},
forecasts (target_name, season, actual, forecast) AS (
    SELECT 'eff', season, eff, eff_lag_1 FROM features
    UNION ALL SELECT 'dpr', season, dpr, dpr_lag_1 FROM features
)
SELECT target_name, season, count(*) AS n, avg(abs(actual - forecast)) AS mae,
       avg((actual - forecast) ** 2) AS mse, sqrt(mse) AS rmse,
       1 - mse / nullif(var_pop(actual), 0) AS r2
FROM forecasts WHERE actual IS NOT NULL
GROUP BY target_name, season
