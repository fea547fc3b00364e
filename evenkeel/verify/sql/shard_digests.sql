-- uses: shard_row_stats
SELECT db_name, shard_no, num_verified AS source_rows, num_verified - num_missing + num_extraneous AS destination_rows,
       num_mismatch + num_missing + num_extraneous = 0 AS is_equal
FROM shard_row_stats WHERE shard_no > 0 AND num_verified + num_extraneous > 0
