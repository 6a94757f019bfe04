WITH RECURSIVE links AS MATERIALIZED (
  SELECT DISTINCT event_id, unnest(teams) AS team_id, unnest(list_reverse(teams)) AS partner
  FROM {{stored_sides}} WHERE event_id IS NOT NULL),
walks AS (
  SELECT event_id, team_id, team_id AS source, false AS odd FROM links GROUP BY ALL HAVING team_id <= min(partner)
  UNION
  SELECT event_id, partner, source, NOT odd FROM walks JOIN links USING (event_id, team_id))
SELECT event_id, team_id, min(source) AS group_id, count(*) OVER (PARTITION BY event_id, min(source)) AS group_teams,
  count(*) > count(DISTINCT source) AS determined
FROM walks GROUP BY event_id, team_id
