-- uses: decode_row_changes, feed_clocks
WITH applied AS (
    SELECT db_name, c.* FROM decode_row_changes c JOIN feed_clocks USING (mapping_id)
    WHERE coalesce(commit_time::DECIMAL(29, 10) > reconciled, true)
    QUALIFY row_number() OVER (PARTITION BY mapping_id, id ORDER BY request_seq DESC, event_pos DESC) = 1
)
SELECT * EXCLUDE (request_seq, event_pos, mapping_id, op, commit_time), true AS touched FROM applied WHERE op = 'U'
UNION ALL BY NAME
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(paid_at)) AS paid_at),
       false AS touched
FROM dst_orders ANTI JOIN applied USING (db_name, id)
