-- uses: log_records
WITH reports AS (
    SELECT *, TRY_CAST(regexp_extract(message, '\(shard (\d+)/(\d+)\)$', 1) AS HUGEINT) AS shard_no,
           TRY_CAST(regexp_extract(message, '\(shard (\d+)/(\d+)\)$', 2) AS HUGEINT) AS shard_count
    FROM log_records WHERE service = 'verify' AND type = 'summary' AND table_label IS NOT NULL
), shards AS (
    FROM reports WHERE shard_no IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, table_label, shard_no)
), tables AS (
    SELECT run_id, table_label, sum(num_truth_rows) AS checked,
           sum(list_sum([num_missing, num_mismatch, num_extraneous, num_column_mismatch])) AS differing,
           list_has_all(list(if(starts_with(message, 'finished'), shard_no, 0)),
               generate_series(1, max(shard_count)::BIGINT))
               AS is_finished
    FROM shards GROUP BY ALL
), runs AS (
    SELECT run_id, coalesce(bool_or(message = 'verification complete'), false) AS completed
    FROM service_logs LEFT JOIN log_records USING (run_id, line_no, service) WHERE service = 'verify' GROUP BY ALL
)
SELECT run_id, coalesce(sum(checked), 0)::BIGINT AS rows_checked, coalesce(sum(differing), 0)::BIGINT AS differences,
       count(*) FILTER (is_finished) AS tables_finished, completed,
       completed AND rows_checked > 0 AND differences = 0 AND tables_finished = 3
           AND list_sort(list(table_label)) = ['public.customers', 'public.order_items', 'public.orders'] AS passed
FROM runs LEFT JOIN tables USING (run_id)
GROUP BY run_id, completed
