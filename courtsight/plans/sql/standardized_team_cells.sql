WITH cells AS {{playoff_example_cells}},
learned AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE NOT is_holdout GROUP BY feature
)
SELECT cells.* REPLACE ((x - mean) / deviation AS x) FROM cells LEFT JOIN learned USING (feature)
