SELECT side, db_name, id, customer_id, order_number, status, created_at, paid_at, total_cents, shipping_country, note
FROM (SELECT 'source' AS side, * FROM src_orders UNION ALL SELECT 'destination', * FROM dst_orders)
