SELECT tmid, count(*) AS appearances, rank() OVER (ORDER BY count(*) DESC) AS place
FROM (SELECT DISTINCT * FROM teams WHERE playoff = 'Y')
GROUP BY tmid
