SELECT row_number() OVER (ORDER BY wl_ratio DESC NULLS LAST, coachid, season, tmid, stint)::INTEGER
       AS place, *
FROM (SELECT coachid, season, tmid, stint, won, lost, won / nullif(won + lost, 0) AS wl_ratio
      FROM coaches)
QUALIFY place <= 35
