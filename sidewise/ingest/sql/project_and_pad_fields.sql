SELECT 'stored_teams' AS source, id, number, team_name, robot_name, organization, registered, grade, region, postcode
FROM stored_teams
UNION ALL
SELECT 'team_feed', id, number, team_name, robot_name, organization, registered, grade, NULL, NULL FROM team_feed
