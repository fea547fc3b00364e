-- uses: published_rows, shop_rows, hourly_verdicts
WITH pairs AS (
    SELECT db_name, table_label, s.cells AS source, d.cells AS destination
    FROM (FROM shop_rows WHERE side = 'source') s FULL JOIN published_rows d USING (db_name, table_label, key_text)
), tables AS (
    SELECT *, unnest(['public.customers', 'public.orders', 'public.order_items']) AS table_label
    FROM hourly_verdicts WHERE step = 6
)
SELECT mapping_id, table_label, status = 'ok' AS reconciled, count(source) AS num_verified,
       count(*) FILTER (source = destination) AS num_success, count(*) FILTER (source <> destination) AS num_mismatch,
       count(source) FILTER (destination IS NULL) AS num_missing,
       count(destination) FILTER (source IS NULL) AS num_extraneous
FROM tables LEFT JOIN pairs USING (db_name, table_label)
GROUP BY ALL
