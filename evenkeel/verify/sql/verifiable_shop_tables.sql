-- The listed shop tables whose rows can be verified, with the columns in which a shadow is compared.
-- uses: listed_tables, comparable_columns
SELECT mapping_id, l.db_name, table_label, [name FOR name IN compared_columns IF name <> 'email_length'] AS names
FROM listed_tables l JOIN comparable_columns c ON c.db_name = l.db_name AND schema_name || '.' || table_name = table_label
WHERE row_verifiable AND table_label IN ('public.customers', 'public.orders', 'public.order_items')
