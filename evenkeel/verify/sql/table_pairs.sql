WITH tables AS (
    SELECT DISTINCT db_name, side, schema_name, table_name FROM catalog_columns
    WHERE side IN ('source', 'destination') AND schema_name NOT IN ('pg_catalog', 'information_schema', 'pg_extension')
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY db_name, schema_name, table_name) = 2 AS is_exact,
           [lower(schema_name), lower(table_name)] AS folded
    FROM tables
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY db_name, side, is_exact, folded ORDER BY schema_name, table_name) AS turn
    FROM marked
)
SELECT db_name, coalesce(s.schema_name, d.schema_name) AS schema_name,
       coalesce(s.table_name, d.table_name) AS table_name,
       CASE WHEN d.side IS NULL THEN 'missing' WHEN s.side IS NULL THEN 'extraneous' ELSE 'verified' END AS status,
       d.schema_name AS destination_schema, d.table_name AS destination_table
FROM (FROM numbered WHERE side = 'source') s
FULL JOIN (FROM numbered WHERE side = 'destination') d USING (db_name, is_exact, folded, turn)
