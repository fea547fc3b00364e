-- The databases that the shop request matches, with their pooled globs.
SELECT db_name, list(schema_glob) AS schema_globs, flatten(list(table_globs)) AS table_globs
FROM (SELECT DISTINCT db_name FROM catalog_columns)
JOIN (VALUES ('shop_*', 'public', ['*']), ('treasury', 'public', ['*']),
             ('outlet_[j-m]*', 'public', ['order?', 'customers']), ('tenant_*', 'billing', ['[!r]*s']),
             ('*[13h]', 'public', ['order_*', 'r*'])) selections(database_glob, schema_glob, table_globs)
  ON db_name GLOB database_glob
GROUP BY ALL
