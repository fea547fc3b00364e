-- uses: listed_tables, table_results
SELECT mapping_id, count(table_label) AS tables_expected, count(*) FILTER (row_verifiable) AS tables_checked,
       coalesce(sum(source_rows), 0)::BIGINT AS rows_checked, coalesce(sum(len(kinds)), 0)::BIGINT AS findings,
       tables_checked = tables_expected AND rows_checked > 0 AND findings = 0 AS passed
FROM feed_mappings LEFT JOIN listed_tables USING (mapping_id, db_name)
LEFT JOIN table_results USING (db_name, table_label)
GROUP BY mapping_id
