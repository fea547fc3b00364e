-- uses: table_drift, hourly_verdicts, planned_changes
SELECT mapping_id, table_label, status,
       count(*) FILTER (status = 'ok' AND action = 'insert') AS inserted,
       count(*) FILTER (status = 'ok' AND action = 'update') AS updated,
       count(*) FILTER (status = 'ok' AND action = 'delete') AS deleted,
       if(status = 'ok', shadow_rows, real_rows) AS rows_after
FROM table_drift JOIN hourly_verdicts USING (mapping_id) LEFT JOIN planned_changes USING (mapping_id, table_label)
WHERE step = 6
GROUP BY ALL
