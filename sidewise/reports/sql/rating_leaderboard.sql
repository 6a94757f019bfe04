WITH named AS MATERIALIZED {{named_ratings}}
SELECT event_id, team_id,
  1 + (SELECT count(*) FROM named o WHERE o.event_id = n.event_id AND o.opr - n.opr > 1e-6) AS position,
  number, team_name, opr, dpr, ccwm
FROM named n
