-- uses: requested_databases, select_tables, table_results
WITH totals AS (
    SELECT db_name, coalesce(sum(len(kinds)), 0)::BIGINT AS findings,
           coalesce(sum(source_rows), 0)::BIGINT AS rows_checked,
           coalesce(list_sort(list(DISTINCT table_label) FILTER (len(kinds) > 0)), []) AS affected_tables
    FROM requested_databases LEFT JOIN (FROM select_tables NATURAL JOIN table_results) USING (db_name)
    GROUP BY ALL
)
SELECT db_name, if(findings > 0, 'failed', 'succeeded') AS status,
       if(findings > 0, 'mismatch_detected', NULL) AS error_code,
       findings, affected_tables, rows_checked, if(max(findings) OVER () > 0, 'failed', 'succeeded') AS job_status
FROM totals
