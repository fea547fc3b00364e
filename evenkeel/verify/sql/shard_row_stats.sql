-- uses: shop_pairs
WITH pairs AS (
    SELECT db_name, key[1]::HUGEINT AS order_id, kind FROM shop_pairs WHERE table_label = 'public.order_items'
), spans AS (
    SELECT db_name, min(order_id) FILTER (kind <> 'extraneous_row') AS low,
           max(order_id) FILTER (kind <> 'extraneous_row') AS high
    FROM pairs GROUP BY ALL
), shards AS (
    SELECT *, greatest((high - low) // 8, 1) AS width, if(low < high, 8, 1) AS last_no,
           unnest(generate_series(0, last_no))::INT AS shard_no
    FROM spans
)
SELECT s.db_name, shard_no, count(*) FILTER (kind <> 'extraneous_row') AS num_verified,
       count(*) FILTER (kind = 'matching_row') AS num_success,
       count(*) FILTER (kind = 'mismatching_row') AS num_mismatch,
       count(*) FILTER (kind = 'missing_row') AS num_missing,
       count(*) FILTER (kind = 'extraneous_row') AS num_extraneous
FROM shards s
LEFT JOIN pairs p ON p.db_name = s.db_name
 AND (shard_no <= 1 OR order_id >= low + width * (shard_no - 1))
 AND (shard_no IN (0, last_no) OR order_id < low + width * shard_no)
GROUP BY ALL
