-- uses: accepted_events, shadow_rows
WITH winners AS (
    SELECT * FROM accepted_events WHERE table_label = 'public.orders' AND key_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mapping_id, key_text ORDER BY commit_time DESC NULLS LAST, arrival DESC) = 1
)
SELECT mapping_id, w.cells['id']::BIGINT AS id, w.cells['status'] AS status,
       make_timestamp(w.cells['paid_at']::BIGINT) AS paid_at, w.cells['total_cents']::BIGINT AS total_cents,
       w.commit_time::VARCHAR AS commit_time, w.cells IS DISTINCT FROM s.cells AS differs_from_shadow
FROM winners w LEFT JOIN shadow_rows s USING (mapping_id, table_label, key_text)
WHERE w.op = 'U'
