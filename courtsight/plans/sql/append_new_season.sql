WITH extended (table_name, season, tmid, measure) AS (
    SELECT 'players_teams', season, tmid, points FROM players_teams
    UNION ALL SELECT 'players_teams', season, tmid, NULL FROM roster_players
    UNION ALL SELECT 'coaches', season, tmid, won FROM coaches
    UNION ALL SELECT 'coaches', season, tmid, NULL FROM roster_coaches
    UNION ALL SELECT 'teams', season, tmid, won FROM teams
    UNION ALL SELECT 'teams', season, tmid, NULL FROM roster_teams
)
SELECT table_name, season, count(*) AS n_rows, count(DISTINCT tmid) AS n_teams,
       count(*) - count(measure) AS n_blank, sum(measure)::BIGINT AS total
FROM extended GROUP BY ALL
