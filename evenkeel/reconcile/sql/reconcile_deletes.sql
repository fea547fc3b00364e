-- uses: planned_changes, last_events
SELECT mapping_id, table_label, key_text,
       list_position(['public.order_items', 'public.orders', 'public.customers'], table_label) AS phase,
       op IS NOT NULL AS seen_in_feed
FROM planned_changes LEFT JOIN last_events USING (mapping_id, table_label, key_text)
WHERE action = 'delete'
