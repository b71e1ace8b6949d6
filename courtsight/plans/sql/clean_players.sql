WITH kept AS {{real_players}},
schools AS (
    SELECT school, row_number() OVER (ORDER BY school NULLS FIRST) - 1 AS code
    FROM (SELECT college AS school FROM kept UNION SELECT collegeother FROM kept)
)
SELECT bioid, dense_rank() OVER (ORDER BY pos) - 1 AS pos_code,
       a.code AS college_code, b.code AS collegeother_code, birthyear, height, weight, numawards
FROM kept
JOIN schools a ON college IS NOT DISTINCT FROM a.school
JOIN schools b ON collegeother IS NOT DISTINCT FROM b.school
