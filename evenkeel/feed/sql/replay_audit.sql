-- uses: accepted_events, listed_columns, bootstrap_tracking
WITH marked AS (
    SELECT *, commit_time IS NOT NULL
              AND arrival > min(arrival) OVER (PARTITION BY mapping_id, table_label, key_text, op, commit_time)
                  AS is_repeat
    FROM accepted_events WHERE key_text IS NOT NULL
), keys AS (
    SELECT mapping_id, table_label, key_text, count(*) AS events, count(*) FILTER (is_repeat) AS repeats,
           arg_max_null(if(op = 'U', stored_values, NULL), arrival) AS row_with,
           arg_max_null(if(op = 'U', stored_values, NULL), arrival) FILTER (NOT is_repeat) AS row_without
    FROM marked GROUP BY ALL
)
SELECT mapping_id, table_label, coalesce(sum(events), 0)::BIGINT AS event_count,
       coalesce(sum(repeats), 0)::BIGINT AS repeats, count(row_with) AS rows_with, count(row_without) AS rows_without,
       count(*) FILTER (row_with IS DISTINCT FROM row_without) AS differing_keys,
       CASE WHEN differing_keys > 0 THEN 'defective' WHEN last_error IS NOT NULL THEN 'operator_action'
            ELSE 'harmless' END AS outcome
FROM bootstrap_tracking
SEMI JOIN (FROM listed_columns WHERE key_size > 0) USING (mapping_id, table_label)
LEFT JOIN keys USING (mapping_id, table_label)
GROUP BY mapping_id, table_label, last_error
