-- The last fetched version of each match, in the columns of the stored table.
SELECT * EXCLUDE (seq) FROM {{flatten_matches}}
WHERE seq IN (SELECT max(seq) FROM match_feed WHERE id IS NOT NULL GROUP BY id)
