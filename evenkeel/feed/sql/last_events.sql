-- The last accepted event of every key.
-- uses: accepted_events
SELECT * FROM accepted_events WHERE key_text IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY mapping_id, table_label, key_text)
