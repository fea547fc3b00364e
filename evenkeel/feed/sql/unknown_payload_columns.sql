-- uses: accepted_events
WITH names AS (
    SELECT *, unnest(list_distinct(members || map_keys(cells))) AS column_name FROM accepted_events WHERE op = 'U'
)
SELECT mapping_id, table_label, column_name, if(column_name IN members, 'unknown', 'absent') AS drift,
       count(*) AS event_count, min(request_seq) AS first_seq, max(request_seq) AS last_seq
FROM names WHERE NOT (column_name IN members AND map_contains(cells, column_name))
GROUP BY ALL
