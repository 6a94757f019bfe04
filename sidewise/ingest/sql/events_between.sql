SELECT * EXCLUDE (seq),
  strftime(start, '%Y-%m-%dT%H:%M:%S') AS start_iso, strftime("end", '%Y-%m-%dT%H:%M:%S') AS end_iso
FROM {{current_events}}
WHERE start >= TIMESTAMP '2023-09-01' AND "end" <= TIMESTAMP '2024-01-13'
