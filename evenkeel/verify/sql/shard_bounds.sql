-- uses: order_shards
SELECT db_name, shard_no, start_id, end_id, rows_read AS source_rows FROM order_shards
