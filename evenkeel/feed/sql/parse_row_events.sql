-- uses: parsed_events
SELECT request_seq, event_pos, if(error_code IS NULL, source_database, NULL) AS db_name,
       if(error_code IS NULL, schema_name, NULL) AS schema_name, if(error_code IS NULL, table_name, NULL) AS table_name,
       if(error_code IS NULL, op, NULL) AS op, error_code
FROM parsed_events
