WITH listed AS (
  SELECT id, event.id AS event_id, unnest(alliances) AS a, generate_subscripts(alliances, 1) - 1 AS alliance_pos
  FROM {{current_match_records}}),
seated AS (SELECT *, unnest(a.teams) AS seat, generate_subscripts(a.teams, 1) - 1 AS slot FROM listed)
SELECT id AS match_id, alliance_pos, slot, event_id, a.color, a.score, seat.team.id AS team_id,
  seat.team.name AS team_name
FROM seated
