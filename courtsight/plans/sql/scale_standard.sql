WITH scaled AS (
    SELECT playerid, season, stint, tmid, is_holdout, feature,
           (x - mean) / if(low = high, 1, deviation) AS x
    FROM {{lag_cells}}
)
SELECT * FROM {{scaled_lags}}
