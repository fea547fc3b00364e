WITH keys AS (
    SELECT ('0x' || replace(payment_id, '-', '')[:16])::UBIGINT::HUGEINT AS high FROM src_payments
    WHERE regexp_full_match(payment_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
), shards AS (
    SELECT min(high) AS low, greatest((max(high) - min(high)) // 8, 1) AS width,
           unnest(generate_series(1, if(min(high) < max(high), 8, 1)))::INT AS shard_no
    FROM keys
), starts AS (
    SELECT shard_no, if(shard_no > 1, rpad(lpad(hex((low + width * (shard_no - 1))::UBIGINT), 16, '0'), 32, '0'), NULL)
                         ::UUID::VARCHAR AS start_key
    FROM shards
), bounds AS (
    SELECT *, lead(start_key) OVER (ORDER BY shard_no) AS end_key FROM starts
)
SELECT b.*, count(payment_id) AS source_rows
FROM bounds b LEFT JOIN src_payments ON coalesce(payment_id >= start_key, true) AND coalesce(payment_id < end_key, true)
GROUP BY ALL
