-- The seats of the nested matches in the relation loaded, and of the stored matches that those don't replace.
WITH sides AS (
  SELECT id, event_id, turn, side.color, side.score, side.teams
  FROM (SELECT *, unnest(alliances) AS side, unnest(range(len(alliances))) AS turn FROM loaded)
  WHERE side.color IS NOT NULL),
places AS (
  SELECT id, color, turn, unnest(range(len(teams))) AS slot, unnest(teams).team AS team FROM sides
  UNION ALL
  SELECT id, color, -1, 0, NULL FROM sides),
kept AS (FROM stored_matches ANTI JOIN loaded USING (id)),
seats AS (
  SELECT id, color, slot, event_id, score, team.id AS team_id, team.name AS team_name
  FROM (SELECT DISTINCT ON (id, color, slot) * FROM places ORDER BY turn DESC)
  JOIN (SELECT DISTINCT ON (id, color) * FROM sides ORDER BY turn DESC) USING (id, color)
  UNION ALL SELECT id, 'red', 0, event_id, red_score, red_0_id, red_0_name FROM kept
  UNION ALL SELECT id, 'red', 1, event_id, red_score, red_1_id, red_1_name FROM kept
  UNION ALL SELECT id, 'blue', 0, event_id, blue_score, blue_0_id, blue_0_name FROM kept
  UNION ALL SELECT id, 'blue', 1, event_id, blue_score, blue_1_id, blue_1_name FROM kept)
FROM seats WHERE team_id IS NOT NULL OR team_name IS NOT NULL OR slot = 0 AND score IS NOT NULL
