-- The destination's shop tables after one pass over the whole feed.
-- uses: hourly_verdicts, listed_tables, shadow_rows, shop_rows
WITH replaced AS (
    SELECT db_name, table_label FROM listed_tables JOIN hourly_verdicts USING (db_name) WHERE step = 6 AND status = 'ok'
)
SELECT db_name, table_label, key_text, cells
FROM shop_rows ANTI JOIN replaced USING (db_name, table_label) WHERE side = 'destination'
UNION ALL
SELECT db_name, table_label, key_text,
       if((db_name, table_label) IN (
              SELECT (db_name, schema_name || '.' || table_name) FROM catalog_columns
              WHERE side = 'destination' AND column_name = 'email_length' AND generated_as IS NOT NULL
          ), map_concat(cells, MAP {'email_length': length(cells['email'])::VARCHAR}), cells)
FROM shadow_rows SEMI JOIN replaced USING (db_name, table_label)
