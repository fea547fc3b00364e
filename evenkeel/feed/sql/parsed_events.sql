-- Every event of a row batch with its table, operation and commit time, or its error.
-- uses: parsed_requests
WITH entries AS (
    SELECT request_seq, received_at, mapping_id, db_name, unnest(json_extract(doc, '$.payload[*]')) AS entry,
           unnest(range(event_count))::INT AS event_pos
    FROM parsed_requests WHERE kind = 'row_batch'
), texts AS (
    SELECT *, json_type(entry, '$.source') AS source_type, json_type(entry, '$.after') AS after_type,
           json_type(entry, '$.key') AS key_type,
           [CASE WHEN json_type(entry, path) = 'VARCHAR' THEN nullif(trim(entry ->> path, e' \t\r\n'), '') END
            FOR path IN ['$.source.database_name', '$.source.schema_name', '$.source.table_name', '$.topic', '$.op',
                         '$.source.ts_hlc', '$.updated']] AS given
    FROM entries
), meanings AS (
    SELECT *, [nullif(regexp_extract(given[4], pattern, 1), '')
               FOR pattern IN ['^([^.]*)', '^[^.]*\.([^.]*)', '(?s)^[^.]*\.[^.]*\.(.*)']] AS topic_pieces,
           if(source_type IS NULL, topic_pieces, given[1:3]) AS names,
           CASE WHEN given[5] IN ('c', 'u', 'r') THEN 'U' WHEN given[5] = 'd' THEN 'D'
                WHEN given[5] IS NOT NULL THEN NULL
                WHEN after_type = 'OBJECT' THEN 'U' WHEN after_type = 'NULL' THEN 'D' END AS op
    FROM texts
), unquoted AS (
    SELECT *, [CASE WHEN name LIKE '"%"' THEN replace(name[2:-2], '""', '"') ELSE name END
               FOR name IN [trim(piece, e' \t\r\n') FOR piece IN names[2:3]]] AS plain
    FROM meanings
)
SELECT request_seq, event_pos, received_at, mapping_id, db_name, entry, key_type, op,
       names[1] AS source_database, plain[1] AS schema_name, plain[2] AS table_name,
       plain[1] || '.' || plain[2] AS table_label,
       TRY_CAST(regexp_extract(given[if(source_type IS NULL, 7, 6)], '^\d{1,19}(\.\d{1,10})?$') AS DECIMAL(29, 10))
           AS commit_time,
       CASE WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'invalid_row_event'
            WHEN source_type <> 'OBJECT' THEN 'invalid_source'
            WHEN source_type IS NULL AND given[4] IS NULL THEN 'missing_source'
            WHEN list_count(names) < 3 THEN if(source_type IS NULL, 'invalid_topic', 'missing_source_field')
            WHEN op IS NULL AND given[5] IS NOT NULL THEN 'unsupported_operation'
            WHEN op IS NULL THEN if(after_type IS NULL, 'missing_operation', 'invalid_after')
            WHEN key_type IS NULL THEN 'missing_key'
            WHEN key_type NOT IN ('OBJECT', 'ARRAY') THEN 'invalid_key'
            WHEN op = 'U' AND after_type IS NULL THEN 'missing_after'
            WHEN op = 'U' AND after_type <> 'OBJECT' THEN 'invalid_after' END AS error_code
FROM unquoted
