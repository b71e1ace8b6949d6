WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::INTEGER AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
                 AS parts
          FROM roster_files)
),
split AS (
    SELECT file_id, line_no,
           if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*'),
              [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
              NULL) AS fields
    FROM lines WHERE line <> ''
),
headers AS (SELECT file_id, [lower(f) FOR f IN fields] AS header FROM split WHERE line_no = 1),
picked AS (
    SELECT file_id, line_no,
           [coalesce(fields[list_position(header, wanted)], '')
            FOR wanted IN ['playerid', 'year', 'stint', 'tmid', 'lgid']] AS five,
           coalesce(len(fields) = len(header), false) AS fits
    FROM split LEFT JOIN headers USING (file_id)
    WHERE line_no > 1
)
SELECT file_id, line_no,
       fits AND NOT list_contains(five, '') AND regexp_full_match(five[2], '[0-9]{1,9}')
            AND regexp_full_match(five[3], '[0-9]{1,9}') AS is_good,
       if(is_good, five[1], NULL) AS playerid,
       if(is_good, five[2], NULL)::INTEGER AS season,
       if(is_good, five[3], NULL)::INTEGER AS stint,
       if(is_good, five[4], NULL) AS tmid,
       if(is_good, five[5], NULL) AS lgid
FROM picked
