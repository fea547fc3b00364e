-- The status of a pass at each hourly step, and the table on which it fails.
-- uses: validate_mappings, listed_tables, hourly_cutoffs, hourly_repeated_values, hourly_orphans
WITH failures AS (
    SELECT step, mapping_id, table_label, 1 AS failure FROM validate_mappings, hourly_cutoffs WHERE problem IS NOT NULL
    UNION SELECT step, mapping_id, table_label, 2 FROM hourly_repeated_values
    UNION SELECT step, mapping_id, table_label, 3 FROM hourly_orphans
), ranked AS (
    FROM failures JOIN validate_mappings USING (mapping_id, table_label)
    JOIN listed_tables USING (mapping_id, table_label)
)
SELECT step, mapping_id, m.db_name, coalesce(['definition', 'unique', 'foreign_key'][min(failure)], 'ok') AS status,
       arg_min(table_label, coalesce(upsert_rank, list_position)) AS failing_table
FROM (FROM feed_mappings, hourly_cutoffs) m LEFT JOIN ranked USING (step, mapping_id)
GROUP BY ALL
