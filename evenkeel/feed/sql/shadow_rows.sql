-- uses: accepted_events, last_events
SELECT * FROM last_events WHERE op = 'U' UNION ALL SELECT * FROM accepted_events WHERE key_size = 0
