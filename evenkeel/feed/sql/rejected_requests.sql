-- uses: parsed_requests, parsed_events, route_requests, column_violations
WITH errors AS (
    SELECT request_seq, 1 AS stage_no, 'mapping' AS stage, 'unknown_mapping' AS error_code, 404 AS http_status,
           NULL::INT AS error_pos
    FROM parsed_requests WHERE mapping_id IS NULL
    UNION ALL SELECT request_seq, 2, 'body', error_code, 400, NULL FROM parsed_requests
    UNION ALL SELECT request_seq, 3, 'event', error_code, 400, event_pos FROM parsed_events
    UNION ALL SELECT request_seq, 4, 'route', error_code, 400, error_pos FROM route_requests
    UNION ALL SELECT request_seq, 5, 'store', problem, 500, event_pos FROM column_violations
)
SELECT * EXCLUDE (stage_no) FROM errors WHERE error_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_seq ORDER BY stage_no, error_pos, error_code) = 1
