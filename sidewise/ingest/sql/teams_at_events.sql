SELECT * EXCLUDE (seq) FROM {{current_teams}}
WHERE grade = 'High School' AND id IN (SELECT team_id FROM attendance JOIN api_requests USING (event_id))
