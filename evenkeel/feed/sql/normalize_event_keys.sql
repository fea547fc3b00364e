-- uses: event_values, rejected_requests
SELECT request_seq, event_pos, column_name, mapping_id, table_label,
       if(key_type = 'ARRAY', 'positional', 'named') AS key_form, in_key AS key_value,
       if(op = 'U', in_row, NULL) AS row_value, if(op = 'U', coalesce(in_key = in_row, false), NULL) AS agrees
FROM event_values ANTI JOIN rejected_requests USING (request_seq)
WHERE key_no IS NOT NULL
