-- uses: accepted_events, standing_watermarks
SELECT request_seq, event_pos, mapping_id, table_label, commit_time::VARCHAR AS commit_time,
       standing::VARCHAR AS standing_watermark, (floor(standing - commit_time)::HUGEINT // 1000000)::BIGINT AS behind_ms
FROM accepted_events JOIN standing_watermarks USING (request_seq, mapping_id)
WHERE commit_time <= standing
