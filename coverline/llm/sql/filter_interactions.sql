-- Every document under every order of the five filters, with the step that removes it.
WITH texts AS (
    SELECT
        doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT
        doc_id, part,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed
    FROM texts
), words_of_five AS (
    SELECT ['ABCDE'[1 + code // place % 5] FOR place IN [1, 5, 25, 125, 625]] AS letters FROM range(3125) codes(code)
), steps AS (
    SELECT
        array_to_string(letters, '') AS filter_order, step::INT AS step,
        letters[step] AS letter, letters[:step - 1] AS earlier
    FROM words_of_five, range(1, 6) numbers(step)
    WHERE list_unique(letters) = 5
), fates AS (
    SELECT *, contains(failed, letter) AS fails, list_has_any(string_split(failed, ''), earlier) AS gone
    FROM judged LEFT JOIN labels USING (doc_id), steps
), counted AS (
    SELECT
        part, filter_order, step, letter,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley FROM counted
