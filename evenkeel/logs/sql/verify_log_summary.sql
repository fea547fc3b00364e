-- uses: log_records
SELECT run_id, line_no, db_name, table_schema, table_name, message, num_truth_rows, num_success, num_missing,
       num_mismatch,
       num_extraneous, max(line_no) FILTER (message = 'verification complete') OVER (PARTITION BY run_id)
           AS completed_line
FROM log_records WHERE service = 'verify'
QUALIFY type = 'summary' AND has_table_name
