-- uses: verified_rows
SELECT db_name, schema_name, table_name, column_name, count(*) AS mismatching_rows,
       count(*) FILTER (detail = column_name) AS sole_mismatches, min(key_text) AS sample_key
FROM (SELECT *, unnest(string_split(detail, ',')) AS column_name FROM verified_rows WHERE detail <> '')
GROUP BY ALL
