-- The words of each document and the places where they name a licence, by trying every phrase at every word.
WITH phrases(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
           (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT number, label, unnest(list_filter(range(len(words)), lambda n: words[n + 1 : n + len(phrase)] = phrase)) AS word
    FROM texts JOIN phrases ON list_contains(words, phrase[1])
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word,
       max(word) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (number)
GROUP BY number
