WITH measured AS (
    SELECT *, sqrt(sum(x * x) OVER (PARTITION BY playerid, season, stint, tmid)) AS row_norm
    FROM {{lag_cells}}
),
scaled AS (
    SELECT playerid, season, stint, tmid, row_norm, feature, x / if(row_norm = 0, 1, row_norm) AS x
    FROM measured
)
SELECT * FROM {{scaled_lags}}
