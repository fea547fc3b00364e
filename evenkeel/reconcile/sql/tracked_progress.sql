-- The control records after a pass, without the freely worded error texts.
-- uses: table_clocks, hourly_verdicts
SELECT mapping_id, table_label,
       if(status = 'ok', greatest(received, reconciled), reconciled)::VARCHAR AS reconciled_watermark,
       if(status = 'ok', coalesce(received, succeeded), succeeded)::VARCHAR AS last_success_watermark,
       CASE WHEN table_label = failing_table THEN 'new' WHEN status <> 'ok' AND last_error IS NOT NULL THEN 'kept'
            ELSE 'none' END AS error_state
FROM table_clocks JOIN hourly_verdicts USING (mapping_id)
WHERE step = 6
