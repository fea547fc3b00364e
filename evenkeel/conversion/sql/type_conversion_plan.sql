WITH sized AS (
    SELECT *, TRY_CAST(regexp_extract(type_args, '^([+-]?\d+),[+-]?\d+$', 1) AS HUGEINT) AS digits,
           TRY_CAST(regexp_extract(type_args, '^[+-]?\d+,([+-]?\d+)$', 1) AS HUGEINT) AS decimals,
           CASE WHEN type_kind <> 'base' THEN 'unknown_type'
                WHEN type_name <> 'numeric' OR type_args IS NULL THEN NULL
                WHEN digits IS NULL OR decimals > digits THEN 'invalid_decimal'
                WHEN decimals < 0 THEN 'negative_scale' END AS reason
    FROM catalog_columns WHERE side = 'source'
)
SELECT db_name, schema_name, table_name, column_name,
       CASE WHEN reason IS NULL THEN concat(type_name, '(' || type_args || ')')
            WHEN reason = 'negative_scale' THEN 'numeric(' || digits || ',0)' END AS target_type,
       CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'negative_scale' THEN 'warning' ELSE 'blocking' END AS severity,
       reason
FROM sized
