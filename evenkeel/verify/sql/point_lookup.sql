-- uses: log_records
WITH wanted AS (
    SELECT db_name, TRY_CAST(regexp_extract(primary_key[1], '^\d+$') AS BIGINT) AS id FROM log_records
    WHERE type = 'data' AND table_schema = 'public' AND table_name = 'orders' AND len(primary_key) = 1
)
SELECT side, db_name, id, customer_id, order_number, status, created_at, paid_at, total_cents, shipping_country, note
FROM (SELECT 'source' AS side, * FROM src_orders UNION ALL SELECT 'destination', * FROM dst_orders)
SEMI JOIN wanted USING (db_name, id)
