-- Each row of documents with its words, and a number that tells repeated rows apart.
SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
