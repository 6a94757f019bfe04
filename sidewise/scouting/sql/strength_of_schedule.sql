WITH ratings AS MATERIALIZED {{event_ratings}},
seated AS (SELECT * FROM {{alliance_incidence}} JOIN ratings USING (event_id, team_id))
SELECT s.event_id, s.team_id,
  count(*) FILTER (o.color = s.color) AS partner_count, count(*) FILTER (o.color <> s.color) AS opponent_count, s.opr,
  avg(o.opr) FILTER (o.color = s.color) AS partner_opr, avg(o.opr) FILTER (o.color <> s.color) AS opponent_opr
FROM seated s LEFT JOIN seated o ON o.match_id = s.match_id AND o.team_id <> s.team_id
GROUP BY ALL
