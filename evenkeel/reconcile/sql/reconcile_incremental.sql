-- uses: hourly_shadow_rows, listed_columns
WITH pairs AS (
    SELECT mapping_id, table_label, key_text, a.cells AS earlier, b.cells AS later,
           CASE WHEN a.cells IS NULL THEN 'insert' WHEN b.cells IS NULL THEN 'delete' ELSE 'update' END AS action
    FROM (FROM hourly_shadow_rows WHERE step = 5) a
    FULL JOIN (FROM hourly_shadow_rows WHERE step = 6) b USING (mapping_id, table_label, key_text)
    WHERE a.stored_values IS DISTINCT FROM b.stored_values
      AND table_label IN ('public.customers', 'public.orders', 'public.order_items')
)
SELECT mapping_id, table_label, key_text, action,
       coalesce(list(column_name ORDER BY column_name) FILTER (
           action = 'update' AND generated_as IS NULL AND earlier[column_name] IS DISTINCT FROM later[column_name]
       ), []) AS changed_columns
FROM pairs JOIN listed_columns USING (mapping_id, table_label)
GROUP BY ALL
