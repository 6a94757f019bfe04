WITH RECURSIVE links AS MATERIALIZED (
  SELECT DISTINCT team_id, unnest(others) AS other
  FROM (SELECT unnest(teams) AS team_id, teams || opponents AS others FROM {{stored_sides}})),
reached AS (
  SELECT team_id, team_id AS source FROM links GROUP BY team_id HAVING team_id = min(other)
  UNION
  SELECT other, source FROM reached JOIN links USING (team_id) WHERE other > source)
SELECT team_id, min(source) AS component_id, count(*) OVER (PARTITION BY min(source)) AS component_teams
FROM reached GROUP BY team_id
