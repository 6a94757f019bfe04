WITH time_texts AS (SELECT unnest([start, "end"]) AS text FROM event_feed),
times AS {{readable_times}}
SELECT DISTINCT seq, id, sku, name, s.instant AS start, e.instant AS "end", level, ongoing, awards_finalized,
  season.id AS season_id, program.id AS program_id
FROM event_feed f
LEFT JOIN times s ON s.text = f.start
LEFT JOIN times e ON e.text = f."end"
