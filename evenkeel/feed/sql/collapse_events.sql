-- uses: accepted_events
SELECT mapping_id, table_label, key_text, arg_max(op, arrival) AS op, max(request_seq) AS request_seq,
       arg_max(event_pos, arrival) AS event_pos,
       count(*) FILTER (op = 'U') AS upserts, count(*) FILTER (op = 'D') AS deletes
FROM accepted_events WHERE key_text IS NOT NULL
GROUP BY ALL
