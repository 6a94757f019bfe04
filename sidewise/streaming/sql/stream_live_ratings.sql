WITH matches AS {{current_matches}} SELECT * FROM {{ratings_by_event}}
