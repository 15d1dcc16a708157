-- The counts on which the quality rules' base verdict rests.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM placed QUALIFY place >= 5
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS words
    FROM repeated, range(5) AS steps(back) GROUP BY doc_id
)
SELECT doc_id,
    len(split.words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    (len(lines) - list_unique(lines))::BIGINT AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
