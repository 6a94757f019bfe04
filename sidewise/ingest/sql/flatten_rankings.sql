SELECT DISTINCT seq, id, rank, wins, losses, ties, wp, ap, sp, high_score, average_points, total_points,
  event.id AS event_id, event.name AS event_name, event.code AS event_code, division.id AS division_id,
  team.id AS team_id, team.name AS team_name, team.code AS team_code
FROM ranking_feed
