-- The keys of all tables whose rows can be verified, with the compared columns in which they differ.
-- uses: shop_pairs, payment_pairs, comparable_columns
WITH pairs AS (
    SELECT db_name, table_label, key_text, kind, mismatching_columns, false AS has_conflict FROM shop_pairs
    UNION ALL
    SELECT 'treasury', 'public.payments', payment_id, kind, mismatching_columns, has_conflict FROM payment_pairs
)
SELECT c.db_name, schema_name, table_name, key_text, kind,
       has_conflict AND 'flag_bits' IN compared_columns AS has_conflict,
       coalesce(array_to_string(list_sort(list_intersect(mismatching_columns, compared_columns)), ','), '') AS detail
FROM pairs p JOIN comparable_columns c ON c.db_name = p.db_name AND schema_name || '.' || table_name = table_label
WHERE row_verifiable
