-- One row per event and column that is read from it. Values are text, instants in microseconds.
-- uses: event_routes, listed_columns
WITH given AS (
    SELECT request_seq, event_pos, mapping_id, table_label, op, key_type, column_name, type_name, not_null, key_no,
           generated_as,
           json_extract_string(entry, if(key_type = 'ARRAY', '/key/' || (key_no - 1), '/key/' || column_name))
               AS in_key,
           json_extract_string(entry, '/after/' || column_name) AS in_row,
           if(op = 'U', in_row, in_key) AS text
    FROM event_routes JOIN listed_columns USING (mapping_id, table_label)
    WHERE op = 'U' OR key_no IS NOT NULL
)
SELECT *,
       CASE type_name
           WHEN 'int8' THEN TRY_CAST(regexp_extract(text, '^[+-]?\d+$') AS BIGINT)::VARCHAR
           WHEN 'timestamptz' THEN epoch_us(TRY_CAST(
               regexp_extract(text, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d.*') || if(regexp_matches(text, ':.*[Z+-]'), '', 'Z')
               AS TIMESTAMPTZ))::VARCHAR
           ELSE text END AS value,
       CASE WHEN value IS NOT NULL THEN NULL WHEN text IS NOT NULL THEN 'bad_value'
            WHEN not_null AND op = 'U' THEN 'null_value' END AS problem
FROM given
