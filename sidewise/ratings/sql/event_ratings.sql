WITH matches AS (SELECT * FROM stored_matches) SELECT *, opr - dpr AS pmr FROM {{ratings_by_event}}
