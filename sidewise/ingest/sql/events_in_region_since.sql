SELECT * EXCLUDE (seq) FROM {{listed_events}}
