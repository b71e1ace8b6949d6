WITH careers AS (SELECT *, false AS added FROM {{usable_stints}})
SELECT * EXCLUDE (added) FROM {{lagged_careers}}
