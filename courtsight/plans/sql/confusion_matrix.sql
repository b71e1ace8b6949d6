SELECT lgid, c.playoff, c.predicted_playoff,
       count(*) FILTER (p.playoff = c.playoff AND p.predicted_playoff = c.predicted_playoff) AS n
FROM {{top_eight_labels}} p,
     (VALUES ('Y', 'Y'), ('Y', 'N'), ('N', 'Y'), ('N', 'N')) c (playoff, predicted_playoff)
WHERE p.playoff IS NOT NULL
GROUP BY ALL
