-- The word count and the phrase mentions of licence_labels.
WITH phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'), ('mit license', 'mit')
), texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), ahead AS (
    SELECT doc_id, place,
        concat_ws(' ', word, lead(word, 1) OVER next, lead(word, 2) OVER next, lead(word, 3) OVER next) || ' ' AS words
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), mentions AS (
    SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(words, phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id)
GROUP BY ALL
