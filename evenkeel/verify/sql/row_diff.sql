-- uses: shop_pairs
WITH cells AS (
    SELECT *, unnest(CASE kind WHEN 'missing_row' THEN map_keys(source) WHEN 'extraneous_row' THEN ['']
                               ELSE mismatching_columns END) AS column_name
    FROM shop_pairs WHERE table_label = 'public.orders'
), shown AS (
    SELECT *, [coalesce(if(column_name IN ('created_at', 'paid_at'),
                           strftime(make_timestamp(TRY_CAST(text AS BIGINT)), '%Y-%m-%dT%H:%M:%S.%fZ'), text), 'NULL')
               FOR text IN [source[column_name], destination[column_name]]] AS texts
    FROM cells WHERE column_name <> 'id'
)
SELECT db_name, key[1] AS id, column_name, kind, if(kind <> 'extraneous_row', texts[1], NULL) AS source_value,
       if(kind = 'mismatching_row', texts[2], NULL) AS destination_value
FROM shown
