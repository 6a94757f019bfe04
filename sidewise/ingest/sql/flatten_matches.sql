WITH records AS (SELECT DISTINCT ON (seq) seq AS origin, * FROM match_feed)
SELECT origin AS seq, * EXCLUDE (origin) FROM {{flat_match_records}}
