-- Every key on which a shadow and its destination table differ.
-- uses: shadow_rows, shop_rows, listed_columns
WITH tables AS (
    SELECT mapping_id, db_name, table_label,
           list(column_name ORDER BY column_name) FILTER (generated_as IS NULL) AS written
    FROM listed_columns WHERE key_size > 0 GROUP BY ALL
), pairs AS (
    SELECT db_name, table_label, key_text, s.cells AS wanted, d.cells AS present
    FROM shadow_rows s FULL JOIN (FROM shop_rows WHERE side = 'destination') d USING (db_name, table_label, key_text)
), compared AS (
    SELECT mapping_id, table_label, key_text,
           CASE WHEN present IS NULL THEN 'insert' WHEN wanted IS NULL THEN 'delete' ELSE 'update' END AS action,
           [name FOR name IN written
            IF wanted IS NOT NULL AND present IS NOT NULL AND wanted[name] IS DISTINCT FROM present[name]]
                AS changed_columns
    FROM pairs JOIN tables USING (db_name, table_label)
)
SELECT * FROM compared WHERE action <> 'update' OR len(changed_columns) > 0
