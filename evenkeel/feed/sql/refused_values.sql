-- uses: event_values, event_routes
SELECT request_seq, event_pos, column_name, mapping_id, table_label, problem FROM event_values WHERE problem IS NOT NULL
UNION ALL
SELECT request_seq, event_pos, '', mapping_id, table_label, 'keyless_delete' FROM event_routes
WHERE op = 'D' AND key_size = 0
