-- The events of requests that are accepted, or would be if a batch could mix tables.
-- uses: event_routes, event_values, refused_values
WITH decoded AS (
    SELECT request_seq, event_pos,
           map(list(column_name ORDER BY column_name), list(value ORDER BY column_name)) AS cells,
           list(value ORDER BY column_name) FILTER (generated_as IS NULL) AS stored_values,
           list(value ORDER BY key_no) FILTER (key_no IS NOT NULL) AS key_values
    FROM event_values GROUP BY ALL
)
SELECT request_seq, event_pos, [request_seq, event_pos] AS arrival, received_at, mapping_id, db_name, table_label, op,
       commit_time, key_size, cells, stored_values, json_keys(entry, '$.after') AS members,
       CASE WHEN list_count(key_values) = key_size THEN array_to_string(key_values, ',') END AS key_text
FROM event_routes JOIN decoded USING (request_seq, event_pos)
WHERE request_seq NOT IN (SELECT request_seq FROM event_routes WHERE table_error IS NOT NULL OR wrong_key_size)
  AND request_seq NOT IN (SELECT request_seq FROM refused_values)
