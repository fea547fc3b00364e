-- uses: accepted_events
SELECT request_seq, event_pos, mapping_id, op, commit_time::VARCHAR AS commit_time, cells['id']::BIGINT AS id,
       cells['customer_id']::BIGINT AS customer_id, cells['order_number'] AS order_number, cells['status'] AS status,
       make_timestamp(cells['created_at']::BIGINT) AS created_at, make_timestamp(cells['paid_at']::BIGINT) AS paid_at,
       cells['total_cents']::BIGINT AS total_cents, cells['shipping_country'] AS shipping_country, cells['note'] AS note
FROM accepted_events WHERE table_label = 'public.orders'
