-- uses: shop_pairs
SELECT db_name, key[1] AS order_id, key[2] AS line_no, kind, mismatching_columns
FROM shop_pairs WHERE table_label = 'public.order_items' AND kind <> 'matching_row'
