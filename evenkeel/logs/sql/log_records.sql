-- The log lines that are JSON objects, each once, with their typed members.
WITH lines AS (SELECT DISTINCT * FROM service_logs),
documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text END::JSON AS doc FROM lines
), members AS (
    SELECT *, [CASE WHEN json_type(doc, '/' || name) = 'VARCHAR' THEN json_extract_string(doc, '/' || name) END
               FOR name IN ['type', 'table_schema', 'table_name', 'message', 'stage', 'outcome', 'time']] AS texts,
           [CASE WHEN json_type(doc, '/' || name) LIKE '%BIGINT'
               THEN TRY_CAST(json_extract_string(doc, '/' || name) AS BIGINT) END
            FOR name IN ['num_truth_rows', 'num_success', 'num_missing', 'num_mismatch', 'num_extraneous',
                         'num_column_mismatch', 'num_rows', 'duration_us']] AS numbers
    FROM documents WHERE json_type(doc) = 'OBJECT'
)
SELECT run_id, line_no, db_name, service, texts[1] AS type, texts[2] AS table_schema, texts[3] AS table_name,
       texts[2] || '.' || texts[3] AS table_label, json_exists(doc, '$.table_name') AS has_table_name,
       texts[4] AS message, texts[5] AS stage, texts[6] AS outcome,
       make_timestamp(epoch_us(TRY_CAST(regexp_extract(texts[7], '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d.*')
           || if(regexp_matches(texts[7], ':.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ))) AS logged_at,
       numbers[1] AS num_truth_rows, numbers[2] AS num_success, numbers[3] AS num_missing, numbers[4] AS num_mismatch,
       numbers[5] AS num_extraneous, numbers[6] AS num_column_mismatch, numbers[7] AS num_rows,
       numbers[8] AS duration_us,
       CASE WHEN list_distinct(json_type(doc, '$.primary_key[*]')) = ['VARCHAR']
            THEN json_extract_string(doc, '$.primary_key[*]') END AS primary_key
FROM members
