WITH listed AS (SELECT seq, id, unnest(alliances) AS a FROM (SELECT DISTINCT ON (seq) * FROM match_feed)),
seated AS (SELECT seq, id, unnest(a.teams) AS seat FROM listed),
time_texts AS (SELECT seq, id, unnest([scheduled, started, updated_at]) AS text FROM match_feed)
SELECT seq, 'no_id' AS rule, id FROM match_feed WHERE id IS NULL
UNION SELECT seq, 'no_event', id FROM match_feed WHERE event.id IS NULL
UNION SELECT seq, 'wrong_event', id FROM match_feed WHERE event.id <> req_event_id
UNION SELECT seq, 'no_division', id FROM match_feed WHERE division.id IS NULL
UNION SELECT seq, 'bad_time', id FROM time_texts LEFT JOIN {{readable_times}} USING (text)
  WHERE text IS NOT NULL AND instant IS NULL
UNION SELECT seq, 'bad_colors', id FROM match_feed WHERE seq NOT IN (
  SELECT seq FROM listed GROUP BY seq HAVING count(*) = 2 AND bool_or(a.color = 'red') AND bool_or(a.color = 'blue'))
UNION SELECT seq, 'not_two_teams', id FROM listed WHERE len(a.teams) IS DISTINCT FROM 2
UNION SELECT seq, 'no_team_id', id FROM seated WHERE seat.team.id IS NULL
UNION SELECT seq, 'team_twice', id FROM seated GROUP BY ALL HAVING count(seat.team.id) > count(DISTINCT seat.team.id)
UNION SELECT seq, 'no_score', id FROM listed WHERE a.score IS NULL
