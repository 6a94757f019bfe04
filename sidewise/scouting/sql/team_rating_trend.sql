SELECT team_id, event_id, row_number() OVER career AS event_no, start, opr, opr - lag(opr) OVER career AS opr_change,
  avg(opr) OVER (career ROWS 2 PRECEDING) AS recent_opr, max(opr) OVER career AS best_opr
FROM {{event_ratings}} JOIN {{events_table}} ON id = event_id
WHERE start IS NOT NULL
WINDOW career AS (PARTITION BY team_id ORDER BY start, event_id)
