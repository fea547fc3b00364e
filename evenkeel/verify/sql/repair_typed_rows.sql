-- uses: payment_pairs
WITH plan AS (SELECT payment_id, kind, kind = 'missing_row' AS is_new, mismatching_columns AS changed
    FROM payment_pairs)
SELECT payment_id, CASE kind WHEN 'missing_row' THEN 'insert' WHEN 'mismatching_row' THEN 'update' ELSE 'none' END
           AS action,
       if(is_new OR 'attempt_no' IN changed, s.attempt_no, d.attempt_no) AS attempt_no,
       if(is_new OR 'captured' IN changed, s.captured <> 0, d.captured) AS captured,
       if(is_new OR 'fee_rate' IN changed, s.fee_rate::VARCHAR::DOUBLE, d.fee_rate) AS fee_rate,
       if(is_new OR 'amount' IN changed, s.amount, d.amount) AS amount,
       if(is_new OR 'payer_ref' IN changed, s.payer_ref, d.payer_ref) AS payer_ref,
       if(is_new OR 'details' IN changed, s.details, d.details) AS details,
       make_timestamp(if(is_new OR 'booked_at' IN changed, epoch_us(s.booked_at), epoch_us(d.booked_at))) AS booked_at,
       if(is_new OR 'flag_bits' IN changed, s.flag_bits, d.flag_bits) AS flag_bits,
       d.risk_score, d.load_batch
FROM src_payments s JOIN plan USING (payment_id) LEFT JOIN dst_payments d USING (payment_id)
