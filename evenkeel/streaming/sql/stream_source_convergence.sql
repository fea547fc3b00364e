-- uses: last_events, shop_rows
SELECT db_name, key_text::BIGINT AS id,
       CASE WHEN s.cells IS NULL THEN 'extraneous_row' WHEN op = 'U' THEN 'mismatching_row' ELSE 'missing_row' END
           AS kind,
       request_seq AS last_seq
FROM (FROM shop_rows WHERE side = 'source') s FULL JOIN last_events e USING (db_name, table_label, key_text)
WHERE table_label = 'public.orders' AND s.cells IS DISTINCT FROM if(op = 'U', e.cells, NULL)
