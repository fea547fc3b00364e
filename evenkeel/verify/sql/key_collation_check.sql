-- uses: column_pairs
SELECT db_name, schema_name, table_name, column_name, s.collation_name AS source_collation,
       d.collation_name AS destination_collation,
       CASE WHEN s.collation_name IS NULL OR d.collation_name IS NULL THEN s.collation_name IS NOT DISTINCT
       FROM d.collation_name
            ELSE split_part(s.collation_name, '.', 1) = split_part(d.collation_name, '.', 1)
                 OR list_bool_and([regexp_matches(name, 'utf8mb4_|^[^.]*\.[^.]*(UTF-8|utf8)')
                                   FOR name IN [s.collation_name, d.collation_name]]) END AS compatible
FROM column_pairs
WINDOW t AS (PARTITION BY db_name, schema_name, table_name)
QUALIFY s.family = 3 AND d.family = 3 AND NOT s.is_array AND count(s.key_no) OVER t = count(d.key_no) OVER t
    AND bool_and(comparable AND coalesce(s.key_no = d.key_no, false)) OVER (t ORDER BY s.key_no NULLS LAST)
