-- uses: listed_tables, listed_columns
WITH RECURSIVE tables AS (
    SELECT mapping_id, table_label, list_position, max(key_size) AS key_size,
           coalesce(list(parent_label) FILTER (parent_label <> table_label AND parent_label IN table_labels), [])
               AS parents
    FROM listed_tables JOIN feed_mappings USING (mapping_id) LEFT JOIN listed_columns USING (mapping_id, table_label)
    GROUP BY ALL
), steps AS (
    SELECT mapping_id, []::VARCHAR[] AS taken FROM feed_mappings
    UNION ALL
    SELECT mapping_id, list_append(taken, arg_min(table_label, list_position))
    FROM steps JOIN tables USING (mapping_id)
    WHERE NOT list_contains(taken, table_label) AND list_has_all(taken, parents)
    GROUP BY mapping_id, taken
), placed AS (
    SELECT *, list_position(taken, table_label) AS place,
           bool_and(key_size IS NOT NULL AND list_contains(taken, table_label)) OVER (PARTITION BY mapping_id)
               AS has_order
    FROM tables JOIN (SELECT mapping_id, arg_max(taken, len(taken)) AS taken FROM steps GROUP BY ALL) USING (mapping_id)
)
SELECT mapping_id, table_label,
       CASE WHEN key_size IS NULL THEN 'missing_table' WHEN place IS NULL THEN 'cycle'
            WHEN key_size = 0 THEN 'no_primary_key' END AS problem,
       CASE WHEN has_order THEN place END::INT AS upsert_rank,
       CASE WHEN has_order THEN len(taken) + 1 - place END::INT AS delete_rank
FROM placed
