WITH scaled AS (
    SELECT playerid, season, stint, tmid, is_holdout, feature,
           (x - q[2]) / if(q[1] = q[3], 1, q[3] - q[1]) AS x
    FROM {{lag_cells}}
)
SELECT * FROM {{scaled_lags}}
