SELECT tmidwinner AS tmid, count(*) AS n_titles, rank() OVER (ORDER BY count(*) DESC) AS place
FROM (SELECT DISTINCT * FROM series_post WHERE rnd = 'F')
GROUP BY tmidwinner
