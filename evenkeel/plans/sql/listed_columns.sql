-- The destination's columns of each listed table.
-- uses: listed_tables
SELECT l.mapping_id, l.table_label, c.*, c.ref_schema || '.' || c.ref_table AS parent_label,
       CASE WHEN pk_position IS NOT NULL THEN row_number() OVER (t ORDER BY pk_position NULLS LAST, ordinal) END
           AS key_no,
       count(pk_position) OVER t AS key_size
FROM listed_tables l
JOIN catalog_columns c
  ON c.side = 'destination' AND c.db_name = l.db_name AND c.schema_name || '.' || c.table_name = l.table_label
WINDOW t AS (PARTITION BY l.mapping_id, l.table_label)
