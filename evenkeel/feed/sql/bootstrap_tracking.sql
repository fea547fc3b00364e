-- uses: listed_tables
WITH records AS (SELECT mapping_id, unnest(table_states, recursive := true) FROM feed_mappings)
SELECT mapping_id, table_label, l.db_name AS source_database,
       mapping_id || '__' || regexp_replace(table_label, '\.', '__') AS shadow_name,
       coalesce(stream_state.stream_status, 'bootstrap_pending') AS stream_status,
       stream_state.received_watermark, stream_state.reconciled_watermark,
       last_success_at, last_success_watermark, last_error
FROM listed_tables l JOIN feed_mappings USING (mapping_id) LEFT JOIN records USING (mapping_id, table_label)
