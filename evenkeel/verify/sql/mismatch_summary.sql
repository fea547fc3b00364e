-- uses: table_results
WITH totals AS (
    SELECT db_name, count(*) FILTER (row_verifiable) AS tables_verified,
           count(*) FILTER (source_rows > 0) AS tables_with_data,
           list_histogram(flatten(list(kinds)))::MAP(VARCHAR, BIGINT) AS counts,
           coalesce(list_sort(list(DISTINCT table_label) FILTER (len(kinds) > 0)), []) AS affected_tables
    FROM (SELECT DISTINCT db_name FROM catalog_columns) LEFT JOIN table_results USING (db_name)
    GROUP BY ALL
)
SELECT db_name, tables_verified, tables_with_data, coalesce(counts['missing_table'], 0) AS missing_tables,
       coalesce(counts['extraneous_table'], 0) AS extraneous_tables,
       coalesce(counts['mismatching_table_definition'], 0) AS definition_mismatches,
       coalesce(counts['missing_row'], 0) AS missing_rows, coalesce(counts['extraneous_row'], 0) AS extraneous_rows,
       coalesce(counts['mismatching_row'], 0) AS mismatching_rows,
       coalesce(counts['mismatching_column'], 0) AS mismatching_columns,
       len(affected_tables) > 0 AS has_mismatches, affected_tables
FROM totals
