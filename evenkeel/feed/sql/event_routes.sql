-- The events of well-formed batches, with each reason why one has no route.
-- uses: parsed_events, listed_columns
SELECT e.* EXCLUDE (error_code), key_size,
       CASE WHEN e.mapping_id IS NULL THEN 'unknown_mapping'
            WHEN source_database <> e.db_name THEN 'source_database_mismatch'
            WHEN key_size IS NULL THEN 'source_table_not_mapped' END AS table_error,
       CASE WHEN table_label <> arg_min(table_label, event_pos) OVER request THEN 'mixed_source_tables' END
           AS mix_error,
       key_type = 'ARRAY' AND json_array_length(entry, '$.key') <> key_size AS wrong_key_size
FROM parsed_events e
LEFT JOIN (SELECT DISTINCT mapping_id, table_label, key_size FROM listed_columns) USING (mapping_id, table_label)
WINDOW request AS (PARTITION BY request_seq)
QUALIFY count(e.error_code) OVER request = 0
