-- uses: column_pairs, key_agreement, key_collation_check
SELECT db_name, schema_name, table_name,
       coalesce(list(column_name ORDER BY s.key_no) FILTER (s.key_no IS NOT NULL), []) AS key_columns,
       coalesce(list(column_name ORDER BY s.key_no NULLS LAST, s.ordinal, column_name) FILTER (comparable), [])
           AS compared_columns,
       bool_and(has_key AND same_key AND coalesce(compatible, true)) AS row_verifiable
FROM column_pairs
JOIN key_agreement USING (db_name, schema_name, table_name)
LEFT JOIN key_collation_check USING (db_name, schema_name, table_name, column_name)
GROUP BY ALL
