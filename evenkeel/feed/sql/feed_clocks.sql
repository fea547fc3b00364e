-- Each mapping's clock values as numbers. "received" takes in its watermark messages.
-- uses: parsed_requests
WITH stored AS (
    SELECT mapping_id, db_name,
           [TRY_CAST(regexp_extract(text, '^\s*(\d{1,19}(\.\d{1,10})?)\s*$', 1) AS DECIMAL(29, 10))
            FOR text IN [starting_cursor, stream_state.received_watermark, stream_state.reconciled_watermark]] AS clocks
    FROM feed_mappings
)
SELECT mapping_id, db_name, clocks[1] AS started, greatest(clocks[2], latest) AS received, clocks[3] AS reconciled
FROM stored LEFT JOIN (SELECT mapping_id, max(watermark) AS latest FROM parsed_requests GROUP BY ALL) USING (mapping_id)
