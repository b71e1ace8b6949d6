SELECT award, count(*) AS n_awards FROM awards_players WHERE award IS NOT NULL GROUP BY award
