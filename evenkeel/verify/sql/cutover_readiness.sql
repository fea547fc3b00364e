-- uses: verify_gate, table_clocks
SELECT mapping_id, received::VARCHAR AS received_watermark, coalesce(received = reconciled, false) AS drained,
       bool_and(is_clean) AS tables_clean, passed AS verified, drained AND tables_clean AND verified AS ready
FROM verify_gate JOIN table_clocks USING (mapping_id)
GROUP BY mapping_id, received, reconciled, passed
