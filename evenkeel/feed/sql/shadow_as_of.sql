-- uses: hourly_shadow_rows
SELECT step AS version_no, mapping_id, cells['status'] AS status, count(*) AS row_count,
       sum(cells['total_cents']::BIGINT)::BIGINT AS total_cents
FROM hourly_shadow_rows WHERE table_label = 'public.orders'
GROUP BY ALL
