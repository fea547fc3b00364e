-- uses: hourly_verdicts, hourly_cutoffs, hourly_shadow_rows, parsed_requests
WITH passes AS (
    SELECT *, max(step) FILTER (status = 'ok') OVER (PARTITION BY mapping_id ORDER BY step) AS last_ok
    FROM hourly_verdicts
)
SELECT p.mapping_id, p.step AS pass_no, status,
       CASE WHEN last_ok IS NOT NULL AND 'public.orders' IN table_labels
            THEN (SELECT count(*) FROM hourly_shadow_rows s
                  WHERE s.step = last_ok AND s.mapping_id = p.mapping_id AND table_label = 'public.orders')
            ELSE (SELECT count(*) FROM dst_orders o WHERE o.db_name = p.db_name) END AS order_rows,
       (SELECT max(watermark)::VARCHAR FROM parsed_requests r
        WHERE r.mapping_id = p.mapping_id AND epoch_us(received_at) < c.cutoff_us) AS reconciled_watermark
FROM passes p JOIN feed_mappings USING (mapping_id) LEFT JOIN hourly_cutoffs c ON c.step = last_ok
