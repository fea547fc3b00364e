-- uses: parsed_requests, feed_clocks, accepted_events
WITH completions AS (
    SELECT c.mapping_id, min(request_seq) AS completed_seq, arg_min(received_at, request_seq) AS completed_at
    FROM feed_clocks c LEFT JOIN parsed_requests r ON r.mapping_id = c.mapping_id AND watermark >= started
    GROUP BY ALL
)
SELECT mapping_id, completed_seq, completed_at,
       count(request_seq) FILTER (completed_seq IS NULL OR request_seq < completed_seq) AS scan_events,
       count(*) FILTER (request_seq > completed_seq) AS later_events
FROM completions LEFT JOIN accepted_events USING (mapping_id)
GROUP BY ALL
