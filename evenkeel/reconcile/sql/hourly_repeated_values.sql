-- uses: hourly_shadow_rows, listed_columns
SELECT step, mapping_id, table_label, column_name, cells[column_name] AS value_text, count(*) AS row_count,
       list(key_text ORDER BY key_text) AS row_keys
FROM hourly_shadow_rows JOIN listed_columns USING (mapping_id, table_label)
WHERE is_unique AND cells[column_name] IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
