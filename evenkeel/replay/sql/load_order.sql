-- The final row of every live key, with its place in a load script.
-- uses: replay_order
WITH winners AS (
    FROM replay_order QUALIFY op = 'U' AND arrival = max(arrival) OVER (PARTITION BY mapping_id, table_label, key_text)
)
SELECT mapping_id, table_label, key_text,
       row_number() OVER (PARTITION BY mapping_id ORDER BY table_rank, string_split(key_text, ',')::BIGINT[])
           AS step_no,
       request_seq, event_pos
FROM winners
