WITH listed AS (SELECT id, event.id AS event_id, unnest(alliances) AS a FROM {{current_match_records}}),
equations AS (
  SELECT event_id AS grp, list_distinct([seat.team.id FOR seat IN a.teams]) AS teams,
    [a.score, sum(a.score) OVER game - a.score] AS targets
  FROM listed WHERE event_id IS NOT NULL AND a.color IN ('red', 'blue')
  WINDOW game AS (PARTITION BY id)
  QUALIFY count(*) OVER game = 2 AND count(a.score) OVER game = 2 AND count(DISTINCT a.color) OVER game = 2)
SELECT grp AS event_id, team_id, x[1] AS opr, x[2] AS dpr, x[1] - x[2] AS ccwm FROM {{minimum_norm}}
