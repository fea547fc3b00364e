-- uses: table_pairs, requested_databases
SELECT db_name, schema_name, table_name, status FROM table_pairs JOIN requested_databases USING (db_name)
WHERE list_bool_or([schema_name GLOB pattern FOR pattern IN schema_globs])
  AND list_bool_or([table_name GLOB pattern FOR pattern IN table_globs])
