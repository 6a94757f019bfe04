WITH requests AS (
  SELECT {lookup: 'ids', turn: request_id} AS request_id,
    'https://results.league.example/v1/events?id[]=' || array_to_string(ids, '&id[]=') || '&per_page=250&page=1' AS url
  FROM {{requested_groups}}
  UNION ALL
  SELECT {lookup: 'range', turn: 0},
    'https://results.league.example/v1/events?start=2023-09-01T00:00:00&end=2024-01-13T00:00:00&per_page=250&page=1'),
winners AS (
  SELECT request_id.lookup AS lookup, id, record FROM {{listed_records}}
  QUALIFY row_number() OVER (PARTITION BY lookup, id ORDER BY request_id DESC, page_no DESC, position DESC) = 1),
time_texts AS (SELECT unnest([record ->> 'start', record ->> 'end']) AS text FROM winners),
times AS {{readable_times}}
SELECT lookup, id, record ->> 'sku' AS sku, record ->> 'name' AS name, s.instant AS start, e.instant AS "end",
  record ->> 'level' AS level, (record ->> 'ongoing')::BOOLEAN AS ongoing,
  (record ->> 'awards_finalized')::BOOLEAN AS awards_finalized, (record ->> '$.season.id')::BIGINT AS season_id,
  (record ->> '$.program.id')::BIGINT AS program_id
FROM winners
LEFT JOIN times s ON s.text = (record ->> 'start')
LEFT JOIN times e ON e.text = (record ->> 'end')
