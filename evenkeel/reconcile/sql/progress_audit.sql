-- uses: table_clocks, accepted_events
SELECT mapping_id, table_label,
       ((floor(received - reconciled)::HUGEINT - if(received < reconciled, 999999, 0)) // 1000000)::BIGINT AS lag_ms,
       count(request_seq) FILTER (coalesce(commit_time > reconciled, true)) AS pending_events,
       is_clean AND coalesce(received = reconciled, false) AS cleanly_reconciled
FROM table_clocks LEFT JOIN accepted_events USING (mapping_id, table_label)
GROUP BY ALL
