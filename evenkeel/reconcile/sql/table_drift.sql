-- uses: bootstrap_tracking, shadow_rows, shop_rows
SELECT mapping_id, table_label,
       (SELECT count(*) FROM shadow_rows s WHERE s.mapping_id = t.mapping_id AND s.table_label = t.table_label)
           AS shadow_rows,
       (SELECT count(*) FROM shop_rows r
        WHERE side = 'destination' AND r.db_name = t.source_database AND r.table_label = t.table_label) AS real_rows,
       last_error IS NOT NULL AS has_error, epoch_us(last_success_at) // 1000000 AS last_success_seconds
FROM bootstrap_tracking t
