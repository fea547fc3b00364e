-- uses: accepted_events
SELECT request_seq, event_pos, mapping_id, cells['event_type'] AS event_type, cells['details'] AS details,
       make_timestamp(cells['logged_at']::BIGINT) AS logged_at
FROM accepted_events WHERE table_label = 'public.audit_trail'
