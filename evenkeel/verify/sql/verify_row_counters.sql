-- uses: verified_rows
WITH rows AS (SELECT *, kind NOT IN ('missing_row', 'extraneous_row') AND detail = '' AS matches FROM verified_rows)
SELECT db_name, schema_name, table_name, count(*) FILTER (kind <> 'extraneous_row') AS num_verified,
       count(*) FILTER (matches AND NOT has_conflict) AS num_success, count(*) FILTER (detail <> '') AS num_mismatch,
       count(*) FILTER (kind = 'missing_row') AS num_missing,
       count(*) FILTER (kind = 'extraneous_row') AS num_extraneous,
       count(*) FILTER (matches AND has_conflict) AS num_conditional_success,
       least(count(*) FILTER (has_conflict), 1) AS num_column_mismatch
FROM rows GROUP BY ALL
