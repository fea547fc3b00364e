WITH RECURSIVE tables AS (
    SELECT DISTINCT db_name, [schema_name, table_name] AS node FROM catalog_columns WHERE side = 'destination'
), edges AS (
    SELECT DISTINCT c.db_name, [schema_name, table_name] AS node, t.node AS parent
    FROM catalog_columns c JOIN tables t ON t.db_name = c.db_name AND t.node[1] = ref_schema AND t.node[2] = ref_table
    WHERE side = 'destination' AND t.node <> [schema_name, table_name]
), sizes AS (
    SELECT db_name, count(*) AS size FROM tables GROUP BY ALL
), walks AS (
    -- Only a cycle allows a walk with as many steps as there are tables.
    SELECT db_name, node, 0 AS steps FROM tables
    UNION
    SELECT e.db_name, e.node, steps + 1
    FROM walks w JOIN sizes USING (db_name) JOIN edges e ON e.db_name = w.db_name AND e.parent = w.node
    WHERE steps < size
)
SELECT db_name, node[1] AS schema_name, node[2] AS table_name, count(DISTINCT parent)::INT AS parent_count,
       CASE WHEN max(steps) < max(size) THEN max(steps) END AS load_level
FROM walks JOIN sizes USING (db_name) LEFT JOIN edges USING (db_name, node)
GROUP BY ALL
