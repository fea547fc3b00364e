WITH pieces AS (
    SELECT DISTINCT run_id, line_no, line_text,
           regexp_extract_all(line_text, '(?s)[A-Za-z][A-Za-z0-9+.-]*://(?:[^\s''"]*[^\s''".,;)\]}])?|.') AS parts
    FROM service_logs
), users_masked AS (
    SELECT *, [regexp_extract(regexp_replace(part, '^([^:]+://[^/?#:]*:)[^/?#]*@', '\1redacted@'),
                              '(?s)^([^?]*)([^#]*)(.*)', ['head', 'query', 'fragment']) FOR part IN parts] AS uris
    FROM pieces
)
SELECT run_id, line_no,
       coalesce(array_to_string([
           uri.head || regexp_replace(uri.query, '(^\?|&)(password|pass|passwd|pwd|sslpassword)=[^&]*',
               '\1\2=redacted', 'g')
                    || uri.fragment FOR uri IN uris], ''), line_text) AS redacted_text,
       coalesce(redacted_text <> line_text, false) AS changed
FROM users_masked
