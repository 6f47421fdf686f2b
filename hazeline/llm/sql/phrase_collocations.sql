-- Every phrase of one to five words is counted, and every candidate is tested against all that are longer.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 6) AS sizes(size))
    GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM frequent WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut
    FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = own.lang AND longer.phrase != own.phrase AND longer.a >= own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
), scored AS (
    SELECT cuts.lang, phrase, a, head.f AS l, tail.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
