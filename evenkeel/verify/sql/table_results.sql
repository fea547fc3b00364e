-- Every table with its checked rows and the kinds of all its findings.
-- uses: table_pairs, comparable_columns, verified_rows, all_findings
SELECT db_name, schema_name, table_name, schema_name || '.' || table_name AS table_label, row_verifiable,
       coalesce(source_rows, 0) AS source_rows, coalesce(kinds, []) AS kinds
FROM table_pairs
NATURAL LEFT JOIN comparable_columns
NATURAL LEFT JOIN (SELECT db_name, schema_name, table_name, count(*) AS source_rows FROM verified_rows
                   WHERE kind <> 'extraneous_row' GROUP BY ALL)
NATURAL LEFT JOIN (SELECT db_name, schema_name, table_name, list(kind) AS kinds FROM all_findings GROUP BY ALL)
