WITH explained AS (
    SELECT playerid, season, stint, tmid, m.lgid, count(*) AS copies,
           CASE WHEN NOT rates_defined THEN 'undefined_rate'
                WHEN bioid IS NULL THEN 'unknown_player'
                WHEN pos IS NULL THEN 'no_position'
                WHEN birthdate = '0000-00-00' THEN 'no_birthdate'
                ELSE 'repeated' END AS reason
    FROM {{player_metrics}} m
    JOIN players_teams USING (playerid, season, stint, tmid)
    LEFT JOIN players ON playerid = bioid
    GROUP BY ALL
)
SELECT * EXCLUDE (copies), copies - (reason = 'repeated')::INTEGER AS n_dropped
FROM explained WHERE n_dropped > 0
