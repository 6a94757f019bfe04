-- Groups of near copies, from the exact overlap of every two documents that share a shingle.
WITH RECURSIVE docs AS MATERIALIZED {{document_words}},
placed AS (SELECT row_no, len(words) AS n_words, generate_subscripts(words, 1) AS place,
                  translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
           FROM docs),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY row_no ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)),
sized AS (SELECT row_no, doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (row_no) GROUP BY ALL),
shared AS (SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
           FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS neighbour FROM shared JOIN sized a ON a.row_no = one JOIN sized b ON b.row_no = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reached AS (SELECT doc_id, doc_id AS origin FROM docs
            UNION SELECT neighbour, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sized LEFT JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
