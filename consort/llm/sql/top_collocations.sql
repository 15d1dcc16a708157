-- The 2,000 strongest phrases of two to four words in each language, counted straight from the texts.
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS piece FROM lowered)
), occurrences AS (
    SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda first: array_to_string(words[first : first + size - 1], ' '))) AS phrase
    FROM pieces, range(1, 5) AS sizes(size)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30
), cuts AS (
    SELECT own.lang, own.phrase, own.f AS a, head.f AS l, rest.f AS r,
        (2000000::HUGEINT * a // (l::HUGEINT + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) AS own
    JOIN counts AS head ON head.lang = own.lang AND head.phrase = array_to_string(words[: k], ' ')
    JOIN counts AS rest ON rest.lang = own.lang AND rest.phrase = array_to_string(words[k + 1 :], ' ')
    WHERE NOT EXISTS (
        FROM candidates AS longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND 100 * longer.f >= 80 * own.f
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY own.lang, own.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts JOIN totals USING (lang)
QUALIFY rank <= 2000
