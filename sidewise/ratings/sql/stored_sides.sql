-- The sides of the stored matches.
WITH matches AS {{matches_table}} SELECT * FROM {{match_sides}}
