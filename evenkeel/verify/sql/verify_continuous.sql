-- uses: hourly_shadow_rows, hourly_cutoffs, shop_rows
WITH pairs AS (
    SELECT step, db_name, [entry FOR entry IN map_entries(s.cells) IF entry.key <> 'email_length'] AS source,
           [entry FOR entry IN map_entries(d.cells) IF entry.key <> 'email_length'] AS destination
    FROM (FROM shop_rows, hourly_cutoffs WHERE side = 'source') s
    FULL JOIN hourly_shadow_rows d USING (step, db_name, table_label, key_text)
    WHERE table_label = 'public.customers'
)
SELECT step AS run_no, db_name, count(source) AS num_verified, count(*) FILTER (source = destination) AS num_success,
       count(*) FILTER (source <> destination) AS num_mismatch,
       count(source) FILTER (destination IS NULL) AS num_missing,
       count(destination) FILTER (source IS NULL) AS num_extraneous
FROM (FROM feed_mappings, hourly_cutoffs) LEFT JOIN pairs USING (step, db_name)
GROUP BY ALL
