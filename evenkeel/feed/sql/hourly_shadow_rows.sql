-- The keyed shadows at each hourly step.
-- uses: accepted_events, hourly_cutoffs
SELECT * FROM accepted_events JOIN hourly_cutoffs ON epoch_us(received_at) < cutoff_us WHERE key_text IS NOT NULL
QUALIFY op = 'U' AND arrival = max(arrival) OVER (PARTITION BY step, mapping_id, table_label, key_text)
