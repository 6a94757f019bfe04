-- The last fetched version of each team, flat.
SELECT * FROM {{flatten_teams}} WHERE seq IN (SELECT max(seq) FROM team_feed WHERE id IS NOT NULL GROUP BY id)
