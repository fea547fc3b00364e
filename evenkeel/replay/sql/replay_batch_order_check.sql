-- uses: parent_states
SELECT mapping_id, table_label, count(*) AS upserts,
       count(*) FILTER (in_arrival_order IS DISTINCT FROM 'U') AS arrival_violations,
       count(*) FILTER (in_batch_order IS DISTINCT FROM 'U') AS batch_violations,
       count(*) FILTER (in_arrival_order IS DISTINCT FROM 'U' AND in_batch_order = 'U') AS cured,
       min(request_seq) FILTER (in_batch_order IS DISTINCT FROM 'U') AS first_failing_seq
FROM parent_states GROUP BY ALL
