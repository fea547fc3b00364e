-- Every column name of a table pair, with its definitions s and d on the two sides.
-- uses: table_pairs
WITH definitions AS (
    SELECT *, CASE WHEN pk_position IS NOT NULL THEN row_number() OVER (
                  PARTITION BY db_name, side, schema_name, table_name
                  ORDER BY pk_position NULLS LAST, column_name) END AS key_no,
           type_name LIKE '%[]' AS is_array,
           MAP {'int2': 1, 'int4': 1, 'int8': 1, 'float4': 2, 'float8': 2, 'text': 3, 'varchar': 3, 'bpchar': 3,
                'json': 4, 'jsonb': 4, 'bit': 5, 'varbit': 5}[regexp_replace(type_name, '\[\]$', '')] AS family
    FROM catalog_columns
), sources AS (
    SELECT db_name, schema_name, table_name, column_name, c AS s
    FROM table_pairs JOIN definitions c USING (db_name, schema_name, table_name)
    WHERE status = 'verified' AND side = 'source'
), destinations AS (
    SELECT p.db_name, p.schema_name, p.table_name, column_name, c AS d
    FROM table_pairs p
    JOIN definitions c ON c.db_name = p.db_name AND c.schema_name = destination_schema
        AND c.table_name = destination_table
    WHERE status = 'verified' AND side = 'destination'
)
SELECT *, coalesce(
           s.type_name = d.type_name
           OR (s.is_array = d.is_array AND (s.family = d.family OR (s.type_kind = 'enum' AND d.type_kind = 'enum')))
           OR least(s.type_name, d.type_name) || '/' || greatest(s.type_name, d.type_name) IN
              ('timestamp/timestamptz', 'uuid/varchar', 'bool/int2', 'text/varbit', 'jsonb/text', 'inet/text'),
           false) AS comparable
FROM sources FULL JOIN destinations USING (db_name, schema_name, table_name, column_name)
