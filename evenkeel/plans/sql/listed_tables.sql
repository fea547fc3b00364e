-- One row per mapping and listed table.
SELECT mapping_id, db_name, unnest(table_labels) AS table_label, generate_subscripts(table_labels, 1) AS list_position
FROM feed_mappings
