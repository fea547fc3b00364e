-- uses: table_pairs
SELECT db_name, schema_name, table_name, status, destination_schema || '.' || destination_table AS destination_label
FROM table_pairs
