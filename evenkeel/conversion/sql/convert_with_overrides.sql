SELECT payment_id, TRY_CAST(attempt_no AS SMALLINT) AS attempt_no,
       TRY_CAST(round(TRY_CAST(regexp_extract(amount, '^([+-]?\d+(\.\d{1,3})?)\d*$', 1) AS DECIMAL(38, 3)), 2)
                AS DECIMAL(12, 2)) AS amount,
       TRY_CAST(regexp_extract(legacy_code, '^[+-]?\d+$') AS INT) AS legacy_code,
       date_trunc('millisecond', booked_at + INTERVAL 500 MICROSECONDS) AS booked_at, risk_score
FROM src_payments
