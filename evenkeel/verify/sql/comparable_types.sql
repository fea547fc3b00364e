-- uses: column_pairs
SELECT s.type_name AS source_type, s.type_kind AS source_kind, d.type_name AS destination_type,
       d.type_kind AS destination_kind, count(*) AS column_count, comparable
FROM column_pairs WHERE s IS NOT NULL AND d IS NOT NULL
GROUP BY ALL
