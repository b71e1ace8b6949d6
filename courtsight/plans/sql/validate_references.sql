WITH series_teams AS (SELECT season, unnest([tmidwinner, tmidloser]) AS tmid FROM series_post),
findings (check_name, season, offender) AS (
    SELECT 'stint_without_player', season, playerid
    FROM players_teams ANTI JOIN players ON playerid = bioid
    UNION ALL SELECT 'roster_without_player', season, playerid
    FROM roster_players ANTI JOIN players ON playerid = bioid
    UNION ALL SELECT 'award_without_player', season, playerid
    FROM awards_players ANTI JOIN players ON playerid = bioid
    UNION ALL SELECT 'stint_without_team', season, tmid
    FROM players_teams ANTI JOIN teams USING (season, tmid)
    UNION ALL SELECT 'series_without_team', season, tmid
    FROM series_teams ANTI JOIN teams USING (season, tmid)
    UNION ALL SELECT 'team_without_stints', season, tmid
    FROM teams ANTI JOIN players_teams USING (season, tmid)
    UNION ALL SELECT 'team_without_coach', season, tmid
    FROM teams ANTI JOIN coaches USING (season, tmid)
)
SELECT *, count(*) AS n_rows FROM findings GROUP BY ALL
