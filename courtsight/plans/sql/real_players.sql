SELECT p.*,
       CASE WHEN regexp_full_match(birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthdate >= '0001'
            THEN year(try_cast(birthdate AS DATE)) END::INTEGER AS birthyear,
       (SELECT count(award) FROM awards_players a WHERE a.playerid = p.bioid) AS numawards
FROM players p
WHERE pos IS NOT NULL AND birthdate IS DISTINCT FROM '0000-00-00'
