-- uses: last_events
SELECT mapping_id, cells['id']::BIGINT AS id, request_seq, event_pos, op = 'D' AS is_deleted, cells['email'] AS email,
       cells['status'] AS status, cells['credit_cents']::BIGINT AS credit_cents
FROM last_events WHERE table_label = 'public.customers'
