SELECT count(*) AS n_rows,
       count(*) FILTER (deathdate IS DISTINCT FROM '0000-00-00') AS n_not_sentinel,
       count(*) - count(deathdate) AS n_null
FROM players
