SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT lineitem) AS distinct_rows,
       CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null_key' WHEN distinct_rows = 1 THEN 'repeated_row'
            ELSE 'conflicting_rows' END AS problem
FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING row_count > 1 OR problem = 'null_key'
