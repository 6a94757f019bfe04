-- Repetition measured by comparing the n-grams and lines themselves.
WITH docs AS MATERIALIZED {{document_words}},
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place
                                                   ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead FROM placed),
repeated AS (SELECT row_no, n, place FROM windows, range(5, 11) AS sizes (n) WHERE len(ahead) >= n
             QUALIFY count(*) OVER (PARTITION BY row_no, array_to_string(ahead[:n], ' ')) > 1),
covered AS (SELECT DISTINCT row_no, n, unnest(range(place, place + n)) AS place FROM repeated),
by_size AS (SELECT row_no, n, count(*) AS words, sum(length(word))::BIGINT AS chars
            FROM covered JOIN placed USING (row_no, place) GROUP BY ALL),
grams AS (SELECT row_no, max(words) FILTER (n = 8) AS in_windows, map(list(n), list(chars)) AS chars
          FROM by_size GROUP BY ALL),
lines AS (SELECT row_no, count(*) AS copies, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
          FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM docs) GROUP BY row_no, line),
line_totals AS (SELECT row_no, sum(copies) AS worded, sum(copies - 1) AS again, sum((copies - 1) * chars) AS again_chars
                FROM lines WHERE chars > 0 GROUP BY ALL),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(again, 0)::BIGINT AS n_dup_lines,
           coalesce(in_windows, 0) AS n_repeat_words, coalesce(worded, 0)::BIGINT AS n_lines,
           coalesce(again_chars, 0)::BIGINT AS dup_line_chars, [coalesce(chars[n], 0) FOR n IN range(1, 11)] AS dup
    FROM docs LEFT JOIN grams USING (row_no) LEFT JOIN line_totals USING (row_no))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * n_dup_lines <= 30 * n_lines AND 100 * dup_line_chars <= 20 * word_chars
           AND list_bool_and([100 * dup[n] <= (20 - n) * word_chars FOR n IN range(5, 11)]) AS kept,
       n_lines, dup_line_chars, dup[5] AS dup_5gram_chars, dup[6] AS dup_6gram_chars, dup[7] AS dup_7gram_chars,
       dup[8] AS dup_8gram_chars, dup[9] AS dup_9gram_chars, dup[10] AS dup_10gram_chars
FROM measured
