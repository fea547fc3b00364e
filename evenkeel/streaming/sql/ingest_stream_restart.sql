-- uses: shadow_rows
SELECT mapping_id, cells['order_id']::BIGINT AS order_id, cells['line_no']::BIGINT AS line_no,
       cells['product_id']::BIGINT AS product_id, cells['quantity']::BIGINT AS quantity,
       cells['unit_price_cents']::BIGINT AS unit_price_cents, cells['discount_cents']::BIGINT AS discount_cents
FROM shadow_rows WHERE table_label = 'public.order_items'
