-- The event ratings of stored teams, with number and display name.
SELECT event_id, team_id, number, team_name || ' - ' || organization AS team_name, opr, dpr, ccwm
FROM {{event_ratings}} JOIN stored_teams ON id = team_id
