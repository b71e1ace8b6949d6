WITH scaled AS (
    SELECT playerid, season, stint, tmid, is_holdout, feature, x / if(reach = 0, 1, reach) AS x
    FROM {{lag_cells}}
)
SELECT * FROM {{scaled_lags}}
