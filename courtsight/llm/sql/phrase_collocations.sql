WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS split(piece)
),
totals AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS first FROM pieces),
frequent AS (
    SELECT lang, words[first:first + size - 1] AS words, count(*) AS a
    FROM starts, range(1, 6) AS sizes(size)
    WHERE first + size - 1 <= len(starts.words)
    GROUP BY 1, 2
    HAVING count(*) >= 100
),
candidates AS (SELECT *, array_to_string(words, ' ') AS phrase FROM frequent WHERE len(words) > 1),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.a >= own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
),
weakest AS (
    SELECT cuts.lang, phrase, cuts.a, head.a AS l, tail.a AS r, n::BIGINT AS n,
        (1000 * cuts.a::HUGEINT * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
