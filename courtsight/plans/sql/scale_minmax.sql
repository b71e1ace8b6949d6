WITH scaled AS (
    SELECT playerid, season, stint, tmid, is_holdout, feature,
           (x - low) / if(low = high, 1, high - low) AS x
    FROM {{lag_cells}}
)
SELECT * FROM {{scaled_lags}}
