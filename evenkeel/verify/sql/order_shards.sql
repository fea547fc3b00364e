-- Eight equal-width id ranges of each database's orders, with what they hold.
WITH shards AS (
    SELECT db_name, min(id)::HUGEINT AS low, greatest((max(id)::HUGEINT - min(id)) // 8, 1) AS width,
           if(min(id) = max(id), 1, 8) AS last_no, unnest(generate_series(1, last_no))::INT AS shard_no
    FROM src_orders GROUP BY db_name
), bounds AS (
    SELECT db_name, shard_no, if(shard_no > 1, low + width * (shard_no - 1), NULL)::BIGINT AS start_id,
           if(shard_no < last_no, low + width * shard_no, NULL)::BIGINT AS end_id
    FROM shards
)
SELECT b.*, count(id) AS rows_read, min(id) AS first_id, max(id) AS last_id,
       coalesce(sum(total_cents), 0)::BIGINT AS total_cents
FROM bounds b
LEFT JOIN src_orders o ON o.db_name = b.db_name AND coalesce(id >= start_id, true) AND coalesce(id < end_id, true)
GROUP BY ALL
