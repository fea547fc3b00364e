-- Every request with the greatest watermark that its mapping had sent before it.
-- uses: parsed_requests
SELECT request_seq, received_at, mapping_id, kind, watermark,
       max(watermark) OVER (PARTITION BY mapping_id ORDER BY request_seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
           AS standing
FROM parsed_requests
