-- Count every phrase of up to four words, score all cuts of the frequent ones and rank those that stand alone.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) split(piece)
), counts AS (
    SELECT lang, run AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS run
        FROM pieces, range(1, 5) sizes(size)
    )
    GROUP BY ALL
    HAVING f >= 30
), scored AS (
    SELECT
        whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
), parts AS (
    SELECT lang, words[first:last] AS words, f
    FROM counts, range(1, 4) firsts(first), range(2, 5) lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT
    lang, array_to_string(words, ' ') AS phrase, a, l, r, n, score,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
FROM scored JOIN sizes USING (lang)
WHERE NOT EXISTS (FROM parts WHERE parts.lang = scored.lang AND parts.words = scored.words AND 100 * parts.f >= 80 * a)
QUALIFY rank <= 2000
