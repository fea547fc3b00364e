-- uses: table_pairs, column_pairs, key_agreement, key_collation_check
WITH details AS (
    SELECT db_name, schema_name, table_name,
           unnest([CASE WHEN d IS NULL THEN 'missing_column:' WHEN s IS NULL THEN 'extraneous_column:'
                        WHEN NOT comparable THEN 'type:' END,
                   CASE WHEN s.not_null <> d.not_null THEN 'not_null:' END]) || column_name AS detail
    FROM column_pairs
    UNION ALL
    SELECT db_name, schema_name, table_name, 'collation:' || column_name FROM key_collation_check WHERE NOT compatible
    UNION ALL
    SELECT db_name, schema_name, table_name,
           CASE WHEN NOT has_key THEN 'no_primary_key' WHEN NOT same_key THEN 'primary_key' END
    FROM key_agreement
)
SELECT db_name, schema_name, table_name, 'mismatching_table_definition' AS kind, detail FROM details
WHERE detail IS NOT NULL
UNION ALL
SELECT db_name, schema_name, table_name, status || '_table', '' FROM table_pairs WHERE status <> 'verified'
