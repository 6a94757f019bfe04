SELECT DISTINCT seq, id, number, team_name, robot_name, organization, registered, grade,
  location.region, location.postcode, location.city, program.id AS program_id
FROM team_feed
