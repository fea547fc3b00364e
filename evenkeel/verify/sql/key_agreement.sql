-- Whether each table pair has a key in the source, and the same one in the destination.
-- uses: column_pairs
SELECT db_name, schema_name, table_name, count(s.key_no) > 0 AS has_key,
       bool_and(s.key_no IS NOT DISTINCT FROM d.key_no AND (s.key_no IS NULL OR comparable)) AS same_key
FROM column_pairs GROUP BY ALL
