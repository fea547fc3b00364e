-- uses: parsed_requests
WITH entries AS (
    SELECT url_path, request_seq, unnest(json_extract(doc, '$.payload[*]')) AS entry
    FROM parsed_requests WHERE NOT json_exists(doc, '$.resolved')
), events AS (
    SELECT *, if(json_type(entry, '$.payload') = 'OBJECT', json_extract(entry, '$.payload'), entry) AS event
    FROM entries WHERE json_type(entry) = 'OBJECT'
), marks AS (
    SELECT url_path, request_seq, 'requests' AS measure, '' AS item FROM feed_requests
    UNION ALL SELECT url_path, request_seq, 'header', unnest(list_distinct([h.name FOR h IN headers]))
    FROM feed_requests
    UNION ALL SELECT url_path, request_seq, 'kind', 'resolved' FROM parsed_requests WHERE json_exists(doc, '$.resolved')
    UNION ALL SELECT url_path, request_seq, 'entries', '' FROM entries
    UNION ALL
    SELECT url_path, request_seq, 'topic', event ->> '$.topic'
    FROM events WHERE json_type(event, '$.topic') = 'VARCHAR' AND (event ->> '$.topic') <> ''
    UNION ALL
    SELECT url_path, request_seq, 'kind',
           CASE WHEN json_exists(event, '$.resolved') THEN 'resolved'
                WHEN json_type(event, '$.op') = 'VARCHAR' AND (event ->> '$.op') <> '' THEN event ->> '$.op'
                WHEN json_type(event, '$.after') <> 'NULL' AND json_type(event, '$.before') <> 'NULL' THEN 'u'
                WHEN json_type(event, '$.after') <> 'NULL' THEN 'c_or_u'
                WHEN json_type(event, '$.before') <> 'NULL' THEN 'd' ELSE 'unknown' END
    FROM events
)
SELECT url_path, measure, item, count(*) AS occurrences, min(request_seq) AS sample_seq FROM marks GROUP BY ALL
