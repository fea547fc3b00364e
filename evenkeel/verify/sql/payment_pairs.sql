-- Every payment of either side with its kind of difference. JSON is compared as its sorted leaves.
WITH texts AS (SELECT details FROM src_payments UNION SELECT details FROM dst_payments),
marked AS (
    -- Numbers become strings first, so that they keep every digit.
    SELECT details, array_to_string([
        CASE WHEN token LIKE '"%' THEN '"s' || token[2:]
             WHEN NOT regexp_matches(token, '^-?\d') THEN token
             WHEN length(token) < 16 THEN '"n' || (token::DOUBLE + 0.0) || '"'
             ELSE '"n' || regexp_replace(token, '(\.\d*[1-9])0+$|\.0+$', '\1') || '"' END
        FOR token IN regexp_extract_all(details, '"(?:[^"\\]|\\.)*"|-?\d[\d.eE+-]*|[^"\d-]+')], '') AS doc
    FROM texts WHERE json_valid(details)
), documents AS (
    SELECT details, list([fullkey, type, atom ->> '$'] ORDER BY fullkey)::VARCHAR AS leaves
    FROM marked, json_tree(doc) GROUP BY ALL
), sides AS (
    SELECT 'source' AS side, * REPLACE (fee_rate::VARCHAR::DOUBLE AS fee_rate, epoch_us(booked_at) AS booked_at)
    FROM src_payments
    UNION ALL BY NAME
    SELECT 'destination' AS side, * REPLACE (captured::INT AS captured, epoch_us(booked_at) AS booked_at)
    FROM dst_payments
), meanings AS (
    SELECT side, payment_id, flag_bits IS NOT NULL AS has_bits, MAP {
        'amount': CASE WHEN regexp_full_match(amount, '[+-]?0+(\.0+)?') THEN '0'
                       WHEN regexp_full_match(amount, '[+-]?\d+(\.\d+)?')
                       THEN regexp_replace(regexp_replace(amount, '(\.\d*[1-9])0+$|\.0+$', '\1'), '^\+?(-?)0*', '=\1')
                       ELSE amount END,
        'attempt_no': attempt_no::VARCHAR, 'booked_at': booked_at::VARCHAR, 'captured': captured::VARCHAR,
        'client_ip': client_ip, 'cutoff_us': cutoff_us::VARCHAR, 'details': coalesce(leaves, details),
        'fee_rate': if(fee_rate = 0, '0', if(isnan(fee_rate), 'nan', fee_rate::VARCHAR)),
        'flag_bits': (flag_bits IS NULL)::VARCHAR, 'payer_ref': payer_ref, 'receipt': hex(receipt),
        'tags': to_json(tags)::VARCHAR, 'tender': tender, 'value_date': value_date::VARCHAR} AS cells
    FROM sides LEFT JOIN documents USING (details)
)
SELECT payment_id,
       if(s.side IS NULL OR d.side IS NULL, [],
          [name FOR name IN map_keys(s.cells) IF s.cells[name] IS DISTINCT FROM d.cells[name]]) AS mismatching_columns,
       CASE WHEN d.side IS NULL THEN 'missing_row' WHEN s.side IS NULL THEN 'extraneous_row'
            WHEN s.cells IS DISTINCT FROM d.cells THEN 'mismatching_row' ELSE 'matching_row' END AS kind,
       coalesce(s.has_bits AND d.has_bits, false) AS has_conflict
FROM (FROM meanings WHERE side = 'source') s FULL JOIN (FROM meanings WHERE side = 'destination') d USING (payment_id)
