-- Every key of the shop tables with both sides' values and its kind of difference.
-- uses: shop_rows
SELECT db_name, table_label, key_text, string_split(key_text, ',')::BIGINT[] AS key, s.cells AS source,
       d.cells AS destination,
       if(s.side IS NULL OR d.side IS NULL, [],
          [name FOR name IN map_keys(s.cells) IF s.cells[name] IS DISTINCT FROM d.cells[name]]) AS mismatching_columns,
       CASE WHEN d.side IS NULL THEN 'missing_row' WHEN s.side IS NULL THEN 'extraneous_row'
            WHEN s.cells IS DISTINCT FROM d.cells THEN 'mismatching_row' ELSE 'matching_row' END AS kind
FROM (FROM shop_rows WHERE side = 'source') s
FULL JOIN (FROM shop_rows WHERE side = 'destination') d USING (db_name, table_label, key_text)
