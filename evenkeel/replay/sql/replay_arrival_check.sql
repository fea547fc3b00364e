-- uses: parent_states
SELECT request_seq, event_pos, mapping_id, table_label, parent_id,
       CASE WHEN in_arrival_order = 'D' THEN 'deleted' WHEN comes_later THEN 'not_yet' ELSE 'never' END AS reason
FROM parent_states WHERE in_arrival_order IS DISTINCT FROM 'U'
