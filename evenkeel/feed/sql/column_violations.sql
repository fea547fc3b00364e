-- uses: refused_values, route_requests
SELECT * FROM refused_values WHERE request_seq IN (SELECT request_seq FROM route_requests WHERE error_code IS NULL)
