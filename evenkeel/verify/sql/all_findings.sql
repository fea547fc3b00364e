-- The findings of a full verification, without their freely worded messages.
-- uses: verify_schema_only, verified_rows
SELECT db_name, schema_name, table_name, kind, '' AS key_text, detail FROM verify_schema_only
UNION ALL
SELECT db_name, schema_name, table_name, kind, key_text, detail FROM verified_rows
WHERE kind IN ('missing_row', 'extraneous_row') OR detail <> ''
UNION ALL
SELECT db_name, schema_name, table_name, 'mismatching_column', min(key_text), 'flag_bits' FROM verified_rows
WHERE has_conflict GROUP BY ALL
