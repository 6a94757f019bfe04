WITH winners AS (
  SELECT req_event_id, req_division_id, max(seq) AS seq, make_timestamp(epoch_us(arg_max(fetched_at, seq))) AS fetched
  FROM match_feed WHERE id IS NOT NULL GROUP BY req_event_id, req_division_id, id)
SELECT req_event_id AS event_id, req_division_id AS division_id, count(*) AS match_count,
  count(*) FILTER (scored) AS scored_count, match_count = scored_count AS complete,
  max(started) AS last_started, max(fetched) AS last_fetched
FROM winners JOIN {{flatten_matches}} USING (seq) GROUP BY req_event_id, req_division_id
