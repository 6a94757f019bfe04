WITH arrivals AS (
  SELECT DISTINCT event_id, team_id, start FROM attendance JOIN stored_events ON id = event_id
  WHERE team_id IS NOT NULL AND start IS NOT NULL),
results AS (SELECT r.*, "end" FROM {{event_ratings}} r JOIN stored_events ON id = event_id)
SELECT a.event_id, a.team_id, count(r.event_id) OVER arrival AS earlier_events, r.event_id AS last_event_id,
  opr, dpr, ccwm
FROM arrivals a LEFT JOIN results r ON r.team_id = a.team_id AND r.event_id <> a.event_id AND r."end" < a.start
WINDOW arrival AS (PARTITION BY a.event_id, a.team_id)
QUALIFY row_number() OVER (arrival ORDER BY r."end" DESC, r.event_id DESC) = 1
