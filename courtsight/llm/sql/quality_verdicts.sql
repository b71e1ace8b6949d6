WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS content
    FROM placed_words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated_windows AS (
    SELECT doc_id, place FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM repeated_windows) GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           regexp_replace(regexp_replace(lower(line), '[\p{P}\x20\x09-\x0D]+', '', 'g'),
                          '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE n_words > 0
), judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised)
              > greatest(5, 0.001 * count(DISTINCT doc_id) OVER (PARTITION BY source)) AS removed
    FROM lines
), line_figures AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           sum(n_words) FILTER (removed) AS n_removed_words
    FROM judged_lines GROUP BY doc_id
), figures AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN line_figures USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words
           AND n_words - n_removed_words >= 50 AS kept,
       n_removed_lines, n_removed_words
FROM figures
