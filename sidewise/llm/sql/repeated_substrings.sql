-- Repeated strings, from a digest of every window of 400 bytes, and of 200 for those that are only reported.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS content,
           strlen(coalesce(text, '')) AS n_bytes
    FROM documents),
windows AS (SELECT row_no, unnest(range(n_bytes - 399)) AS start, content FROM docs),
repeated AS (SELECT row_no, start FROM (SELECT row_no, start, md5_number(content[start + 1:start + 400]) AS digest
                                        FROM windows)
             QUALIFY count(*) OVER (PARTITION BY digest) > 1),
stops AS (SELECT *, lag(start + 400) OVER (PARTITION BY row_no ORDER BY start) AS reach
          FROM (SELECT *, true AS removed FROM repeated UNION ALL SELECT row_no, n_bytes, false FROM docs)),
gaps AS (SELECT row_no, removed, coalesce(reach, 0) + 1 AS first, start AS last
         FROM stops WHERE reach IS NULL OR start > reach),
passages AS (SELECT row_no, start FROM (SELECT row_no, start, md5_number(content[start + 1:start + 200]) AS digest
                                        FROM (SELECT row_no, unnest(range(n_bytes - 199)) AS start, content FROM docs))
             QUALIFY count(*) OVER (PARTITION BY digest) > 1),
reported AS (SELECT row_no, sum(least(step, 200))::BIGINT AS n_repeated
             FROM (SELECT row_no, start - lag(start) OVER (PARTITION BY row_no ORDER BY start) AS step FROM passages)
             GROUP BY row_no)
SELECT doc_id, n_bytes, n_bytes - sum(last - first + 1)::BIGINT AS n_removed, count(*) FILTER (removed) AS n_spans,
       sha256(unhex(string_agg(hex(content[first:last]), '' ORDER BY first))) AS kept_sha256,
       coalesce(any_value(n_repeated), 0) AS n_repeated
FROM docs JOIN gaps USING (row_no) LEFT JOIN reported USING (row_no) GROUP BY row_no, doc_id, n_bytes
