SELECT DISTINCT ON (id) id, number, team_name, robot_name, organization, registered, grade,
  location IS NOT NULL AS has_location, location.address_1, location.city, location.postcode,
  location.coordinates.lat, location.coordinates.lon, program.code AS program_code
FROM team_feed WHERE id IS NOT NULL ORDER BY id, seq DESC
