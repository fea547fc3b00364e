-- uses: decode_row_changes, shadow_rows
SELECT * EXCLUDE (request_seq, event_pos, op, commit_time)
FROM decode_row_changes SEMI JOIN shadow_rows USING (request_seq, event_pos)
