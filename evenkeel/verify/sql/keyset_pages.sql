WITH paged AS (
    SELECT *, [order_id, line_no] AS key,
           (row_number() OVER (PARTITION BY db_name ORDER BY order_id, line_no) + 999) // 1000 AS page_no
    FROM src_order_items
)
SELECT db_name, page_no, min(key)[1] AS first_order_id, min(key)[2] AS first_line_no, max(key)[1] AS last_order_id,
       max(key)[2] AS last_line_no, count(*) AS row_count, sum(quantity)::BIGINT AS quantity
FROM paged GROUP BY ALL
