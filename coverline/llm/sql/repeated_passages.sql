-- A word is removed when one of the 35-word windows over it starts anywhere else as well.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT
        doc_id,
        unnest(range(len(words))) AS place,
        unnest(words) AS word,
        unnest([IF(i + 34 <= len(words), array_to_string(words[i:i + 34], ' '), NULL) FOR i IN range(1, len(words) + 1)]) AS passage
    FROM texts
), repeated AS (
    SELECT passage, true AS repeats FROM placed GROUP BY passage HAVING count(*) > 1
), judged AS (
    SELECT doc_id, place, word, count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM placed LEFT JOIN repeated USING (passage)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
