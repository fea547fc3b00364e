-- uses: event_routes
WITH requests AS (
    SELECT request_seq, mapping_id, min(table_label) AS label,
           arg_min(coalesce(table_error, mix_error), event_pos) AS first_error,
           min(event_pos) FILTER (coalesce(table_error, mix_error) IS NOT NULL) AS table_pos,
           min(event_pos) FILTER (wrong_key_size) AS key_pos
    FROM event_routes GROUP BY ALL
)
SELECT request_seq, mapping_id, CASE WHEN coalesce(table_pos, key_pos) IS NULL THEN label END AS table_label,
       coalesce(first_error, CASE WHEN key_pos IS NOT NULL THEN 'invalid_primary_key_count' END) AS error_code,
       CASE WHEN mapping_id IS NOT NULL THEN coalesce(table_pos, key_pos) END AS error_pos
FROM requests
