WITH loaded AS (
  SELECT DISTINCT id, event.id AS event_id, alliances FROM match_feed
  WHERE seq IN (SELECT seq FROM {{incremental_winners}} WHERE table_name = 'matches'))
FROM {{seats_after_load}}
