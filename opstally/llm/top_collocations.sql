WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2),
                                       lambda start: words[start:start + size - 1])) AS words
    FROM pieces, range(1, 5) AS sizes(size)
),
frequent AS (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30),
scored AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * whole.f // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
),
inside AS (
    SELECT lang, f, words[start:start + size - 1] AS words
    FROM frequent, range(2, 4) AS sizes(size), range(1, 4) AS starts(start)
    WHERE size < len(frequent.words) AND start + size - 1 <= len(frequent.words)
),
standalone AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored
    WHERE NOT EXISTS (FROM inside WHERE inside.lang = scored.lang AND inside.words = scored.words
                                    AND 100 * inside.f >= 80 * scored.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standalone JOIN totals USING (lang)
QUALIFY rank <= 2000
