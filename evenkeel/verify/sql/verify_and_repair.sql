-- uses: shop_pairs
WITH pairs AS (SELECT *, len([name FOR name IN mismatching_columns IF name <> 'email_length']) AS cells FROM shop_pairs)
SELECT db_name, table_label, count(*) FILTER (kind = 'missing_row') AS inserted, count(*) FILTER (cells > 0) AS updated,
       sum(cells)::BIGINT AS cells_updated, count(*) FILTER (kind = 'extraneous_row') AS deleted,
       count(source) AS rows_after, 0::BIGINT AS differences_after
FROM pairs GROUP BY ALL
