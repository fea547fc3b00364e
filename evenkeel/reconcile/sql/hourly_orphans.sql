-- uses: hourly_shadow_rows, listed_columns, listed_tables
SELECT c.step, c.mapping_id, c.table_label, c.key_text, column_name, parent_label,
       c.cells[column_name]::BIGINT AS parent_id
FROM hourly_shadow_rows c
JOIN listed_columns USING (mapping_id, table_label)
SEMI JOIN listed_tables l ON l.mapping_id = c.mapping_id AND l.table_label = parent_label
ANTI JOIN hourly_shadow_rows p
  ON p.step = c.step AND p.mapping_id = c.mapping_id AND p.table_label = parent_label
      AND p.key_text = c.cells[column_name]
WHERE c.cells[column_name] IS NOT NULL
