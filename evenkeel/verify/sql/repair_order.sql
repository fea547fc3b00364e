-- The statements of the repair scripts without their wording.
-- uses: verified_rows, comparable_columns
WITH generated AS (
    SELECT db_name, schema_name, table_name, list(column_name) AS generated_columns
    FROM catalog_columns WHERE side = 'destination' AND generated_as IS NOT NULL GROUP BY ALL
), planned AS (
    SELECT db_name, schema_name || '.' || table_name AS table_label, key_text,
           CASE kind WHEN 'missing_row' THEN 'insert' WHEN 'extraneous_row' THEN 'delete' ELSE 'update' END AS action,
           if(kind = 'missing_row', compared_columns, string_split(detail, ',')) AS touched,
           list_concat(generated_columns, ['']) AS left_out,
           list_position(['customers', 'orders', 'order_items', 'payments'], table_name) AS place
    FROM verified_rows JOIN comparable_columns USING (db_name, schema_name, table_name)
    LEFT JOIN generated USING (db_name, schema_name, table_name)
), statements AS (
    SELECT *, list_sort([name FOR name IN touched IF NOT list_contains(left_out, name)]) AS set_columns FROM planned
)
SELECT db_name, table_label, key_text, action, set_columns,
       row_number() OVER (
           PARTITION BY db_name
           ORDER BY if(action = 'delete', 9 - place, place), TRY_CAST(string_split(key_text, ',') AS BIGINT[]), key_text
       ) AS step_no
FROM statements WHERE action <> 'update' OR set_columns <> []
