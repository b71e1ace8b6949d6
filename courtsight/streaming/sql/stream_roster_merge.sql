WITH candidates AS (
    SELECT playerid, season, stint, tmid, l.lgid, file_id, line_no, received_at
    FROM {{parse_roster_files}} l JOIN roster_files USING (file_id) WHERE is_good
    UNION ALL BY NAME
    SELECT * FROM roster_players
)
SELECT * EXCLUDE (received_at), count(*) OVER entry = count(file_id) OVER entry AS is_new
FROM candidates
WINDOW entry AS (PARTITION BY playerid, season, stint, tmid)
QUALIFY row_number() OVER (entry ORDER BY received_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
