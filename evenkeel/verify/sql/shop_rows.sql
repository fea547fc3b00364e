-- The rows of all shop tables on both sides. Values are text, instants in microseconds.
WITH customers AS (SELECT 'source' AS side, * FROM src_customers UNION ALL SELECT 'destination', * FROM dst_customers),
orders AS (SELECT 'source' AS side, * FROM src_orders UNION ALL SELECT 'destination', * FROM dst_orders),
items AS (SELECT 'source' AS side, * FROM src_order_items UNION ALL SELECT 'destination', * FROM dst_order_items)
SELECT side, db_name, 'public.customers' AS table_label, id::VARCHAR AS key_text,
       MAP {'created_at': epoch_us(created_at)::VARCHAR, 'credit_cents': credit_cents::VARCHAR, 'email': email,
            'email_length': email_length::VARCHAR, 'id': id::VARCHAR, 'referrer_id': referrer_id::VARCHAR,
            'region': region, 'status': status} AS cells
FROM customers
UNION ALL
SELECT side, db_name, 'public.orders', id::VARCHAR,
       MAP {'created_at': epoch_us(created_at)::VARCHAR, 'customer_id': customer_id::VARCHAR, 'id': id::VARCHAR,
            'note': note, 'order_number': order_number, 'paid_at': epoch_us(paid_at)::VARCHAR,
            'shipping_country': shipping_country, 'status': status, 'total_cents': total_cents::VARCHAR}
FROM orders
UNION ALL
SELECT side, db_name, 'public.order_items', order_id || ',' || line_no,
       MAP {'discount_cents': discount_cents, 'line_no': line_no, 'order_id': order_id, 'product_id': product_id,
            'quantity': quantity, 'unit_price_cents': unit_price_cents}::MAP(VARCHAR, VARCHAR)
FROM items
