-- uses: verifiable_shop_tables, shop_rows, shadow_rows, accepted_events, feed_clocks
WITH copies AS (
    SELECT mapping_id, table_label, key_text, side, [cells[name] FOR name IN names] AS cells
    FROM (FROM shop_rows UNION ALL SELECT 'shadow', db_name, table_label, key_text, cells FROM shadow_rows)
    JOIN verifiable_shop_tables USING (db_name, table_label)
), keys AS (
    SELECT mapping_id, table_label, key_text, any_value(cells) FILTER (side = 'source') AS source,
           [any_value(cells) FILTER (side = 'destination'), any_value(cells) FILTER (side = 'shadow')] AS others
    FROM copies GROUP BY ALL
), judged AS (
    SELECT *, [CASE WHEN other IS NOT DISTINCT FROM source THEN 'match' WHEN other IS NULL THEN 'missing_row'
                    WHEN source IS NULL THEN 'extraneous_row' ELSE 'mismatching_row' END FOR other IN others] AS kinds
    FROM keys
), history AS (
    SELECT mapping_id, table_label, key_text, max(request_seq) AS last_seq,
           bool_or(coalesce(commit_time > reconciled, true)) AS is_pending
    FROM accepted_events JOIN feed_clocks USING (mapping_id) GROUP BY ALL
)
SELECT mapping_id, table_label, key_text, kinds[1] AS destination_kind, kinds[2] AS shadow_kind,
       CASE WHEN kinds[2] <> 'match' THEN 'feed' WHEN is_pending THEN 'lag' ELSE 'destination' END AS cause, last_seq
FROM judged LEFT JOIN history USING (mapping_id, table_label, key_text)
WHERE kinds <> ['match', 'match']
