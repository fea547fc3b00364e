-- The shop events that a replay applies, with their places in both orders.
-- uses: sound_events
WITH ranked AS (
    SELECT *, list_position(['public.customers', 'public.orders', 'public.order_items'], table_label) AS table_rank
    FROM sound_events WHERE key_text IS NOT NULL
)
SELECT *, row_number() OVER (feed ORDER BY arrival) AS arrival_step,
       row_number() OVER (feed ORDER BY request_seq, op DESC, if(op = 'U', table_rank, -table_rank), event_pos)
           AS batch_step
FROM ranked WHERE table_rank IS NOT NULL
WINDOW feed AS (PARTITION BY mapping_id)
