-- For every child upsert, what had last happened to its parent in each order.
-- uses: replay_order
WITH children AS (
    SELECT *, cells[if(table_rank = 2, 'customer_id', 'order_id')] AS parent_key
    FROM replay_order WHERE op = 'U' AND table_rank > 1
)
SELECT c.request_seq, c.event_pos, c.mapping_id, c.table_label, parent_key::BIGINT AS parent_id,
       arg_max(p.op, p.arrival_step) FILTER (p.arrival_step < c.arrival_step) AS in_arrival_order,
       arg_max(p.op, p.batch_step) FILTER (p.batch_step < c.batch_step) AS in_batch_order,
       bool_or(p.op = 'U' AND p.arrival_step > c.arrival_step) AS comes_later
FROM children c
LEFT JOIN replay_order p ON p.mapping_id = c.mapping_id AND p.table_rank = c.table_rank - 1 AND p.key_text = parent_key
WHERE parent_key IS NOT NULL
GROUP BY ALL
