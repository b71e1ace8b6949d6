SELECT tmid, tmname, count(DISTINCT coachid) AS n_coaches
FROM coaches LEFT JOIN (SELECT DISTINCT tmid, tmname FROM teams) USING (tmid)
GROUP BY tmid, tmname
