-- uses: shop_pairs
WITH totals AS (
    SELECT kind, count(*) FILTER (kind <> 'extraneous_row') OVER scan AS num_verified,
           count(*) FILTER (kind = 'matching_row') OVER scan AS num_success,
           count(*) FILTER (kind = 'mismatching_row') OVER scan AS num_mismatch,
           count(*) FILTER (kind = 'missing_row') OVER scan AS num_missing,
           count(*) FILTER (kind = 'extraneous_row') OVER scan AS num_extraneous,
           count(*) OVER scan = count(*) OVER () AS is_final, count(source) OVER () AS source_rows
    FROM shop_pairs WHERE table_label = 'public.order_items'
    WINDOW scan AS (ORDER BY db_name, key)
)
SELECT row_number() OVER reports AS report_no, num_verified, num_success, num_mismatch, num_missing, num_extraneous,
       num_verified - lag(num_verified, 1, 0) OVER reports AS new_rows, is_final
FROM totals WHERE is_final OR (kind <> 'extraneous_row' AND num_verified % 10000 = 0 AND num_verified < source_rows)
WINDOW reports AS (ORDER BY num_verified)
