-- Every request with its mapping, and what its body is. DuckDB itself forgives trailing commas and NaN.
WITH documents AS (
    SELECT request_seq, received_at, url_path, mapping_id, db_name,
           CASE WHEN json_valid(body)
                 AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i:nan|inf)')
                THEN body END::JSON AS doc
    FROM feed_requests LEFT JOIN feed_mappings ON url_path = '/ingest/' || mapping_id
), judged AS (
    SELECT *, trim(doc ->> '$.resolved', e' \t\r\n') AS stated,
           CASE WHEN doc IS NULL THEN 'invalid_json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'expected_object'
                WHEN json_exists(doc, '$.resolved') THEN
                    CASE WHEN json_type(doc, '$.resolved') <> 'VARCHAR' OR stated = '' THEN 'invalid_resolved' END
                WHEN NOT json_exists(doc, '$.payload') THEN 'unsupported_shape'
                WHEN json_type(doc, '$.payload') <> 'ARRAY' THEN 'missing_payload'
                WHEN json_type(doc, '$.length') IS DISTINCT FROM 'UBIGINT' THEN 'missing_length'
                WHEN (doc ->> '$.length') <> json_array_length(doc, '$.payload')::VARCHAR THEN 'length_mismatch'
                WHEN json_array_length(doc, '$.payload') = 0 THEN 'empty_payload' END AS error_code,
           CASE WHEN error_code IS NOT NULL THEN 'invalid' WHEN stated IS NULL THEN 'row_batch' ELSE 'resolved' END
               AS kind
    FROM documents
)
SELECT *, CASE WHEN kind = 'resolved' THEN stated END AS resolved,
       TRY_CAST(regexp_extract(resolved, '^\d{1,19}(\.\d{1,10})?$') AS DECIMAL(29, 10)) AS watermark,
       CASE WHEN kind = 'row_batch' THEN json_array_length(doc, '$.payload') END::INT AS event_count
FROM judged
