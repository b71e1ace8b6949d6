WITH uses (table_name, column_name, tmid) AS (
    SELECT 'teams', 'tmid', tmid FROM teams
    UNION ALL SELECT 'players_teams', 'tmid', tmid FROM players_teams
    UNION ALL SELECT 'coaches', 'tmid', tmid FROM coaches
    UNION ALL SELECT 'teams_post', 'tmid', tmid FROM teams_post
    UNION ALL SELECT 'roster_teams', 'tmid', tmid FROM roster_teams
    UNION ALL SELECT 'series_post', 'tmidwinner', tmidwinner FROM series_post
    UNION ALL SELECT 'series_post', 'tmidloser', tmidloser FROM series_post
)
SELECT table_name, column_name, u.tmid, code AS team_code, d.tmid AS decoded, count(*) AS n_rows
FROM uses u LEFT JOIN {{team_codes}} d ON u.tmid = d.tmid
GROUP BY ALL
