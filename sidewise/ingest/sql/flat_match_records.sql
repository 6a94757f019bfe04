-- The flat form of the nested records in the relation records, which its column origin tells apart.
WITH time_texts AS (SELECT unnest([scheduled, started, updated_at]) AS text FROM records),
times AS {{readable_times}},
listed AS (SELECT origin, unnest(alliances) AS a, generate_subscripts(alliances, 1) AS turn FROM records),
last_listed AS (
  SELECT origin,
    arg_max(a, turn) FILTER (a.color = 'red') AS red,
    arg_max(a.teams, turn) FILTER (a.color = 'red' AND len(a.teams) >= 1) AS red_0,
    arg_max(a.teams, turn) FILTER (a.color = 'red' AND len(a.teams) >= 2) AS red_1,
    arg_max(a, turn) FILTER (a.color = 'blue') AS blue,
    arg_max(a.teams, turn) FILTER (a.color = 'blue' AND len(a.teams) >= 1) AS blue_0,
    arg_max(a.teams, turn) FILTER (a.color = 'blue' AND len(a.teams) >= 2) AS blue_1
  FROM listed GROUP BY origin)
SELECT origin, id, round, instance, matchnum, t1.instant AS scheduled, t2.instant AS started, field, scored, name,
  t3.instant AS updated_at, event.id AS event_id, event.code AS event_code, division.id AS division_id,
  red.score AS red_score,
  red_0[1].team.id AS red_0_id, red_0[1].team.name AS red_0_name,
  red_1[2].team.id AS red_1_id, red_1[2].team.name AS red_1_name,
  blue.score AS blue_score,
  blue_0[1].team.id AS blue_0_id, blue_0[1].team.name AS blue_0_name,
  blue_1[2].team.id AS blue_1_id, blue_1[2].team.name AS blue_1_name
FROM records r
LEFT JOIN last_listed USING (origin)
LEFT JOIN times t1 ON t1.text = r.scheduled
LEFT JOIN times t2 ON t2.text = r.started
LEFT JOIN times t3 ON t3.text = r.updated_at
