SELECT tmid, row_number() OVER (ORDER BY tmid) - 1 AS code FROM (SELECT DISTINCT tmid FROM teams)
