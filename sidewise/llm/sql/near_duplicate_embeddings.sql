-- Links and groups of vectors, from the cosine of every two of one label.
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM vectors WHERE vec_id IS NOT NULL AND list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
                   AND list_bool_or([x != 0 FOR x IN vector])),
links AS MATERIALIZED (
    SELECT a.row_no, a.vec_id, b.vec_id AS neighbour FROM usable a JOIN usable b USING (label)
    WHERE a.row_no != b.row_no
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END),
reached AS (SELECT vec_id, vec_id AS origin FROM vectors
            UNION SELECT neighbour, origin FROM reached JOIN links USING (vec_id))
SELECT vec_id, coalesce(linked, 0) AS n_links, component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors
LEFT JOIN (SELECT row_no, count(*) AS linked FROM links GROUP BY ALL) USING (row_no)
LEFT JOIN (SELECT vec_id, min(origin) AS component_id FROM reached GROUP BY ALL) USING (vec_id)
