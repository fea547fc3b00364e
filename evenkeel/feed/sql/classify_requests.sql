-- uses: parsed_requests
SELECT request_seq, kind, error_code, resolved, event_count FROM parsed_requests
