-- The last fetched version of each match, nested.
SELECT DISTINCT ON (id) * FROM match_feed WHERE id IS NOT NULL ORDER BY id, seq DESC
