-- uses: parsed_requests, rejected_requests
SELECT db_name, CASE WHEN stage IN ('body', 'event') THEN 'unknown' ELSE kind END AS kind,
       CASE http_status WHEN 400 THEN 'bad_request' WHEN 500 THEN 'internal_error' ELSE 'ok' END AS outcome,
       count(*) AS requests, max(received_at) AS last_request_at
FROM parsed_requests LEFT JOIN rejected_requests USING (request_seq)
WHERE mapping_id IS NOT NULL
GROUP BY 1, 2, 3
