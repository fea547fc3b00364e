WITH RECURSIVE levels AS (
    SELECT c.db_name, c.id, 0 AS load_level, c.id AS root_id
    FROM src_customers c ANTI JOIN src_customers p ON p.db_name = c.db_name AND p.id = c.referrer_id AND p.id <> c.id
    UNION ALL
    SELECT c.db_name, c.id, load_level + 1, root_id
    FROM levels p JOIN src_customers c ON c.db_name = p.db_name AND c.referrer_id = p.id AND c.id <> p.id
)
SELECT db_name, id, load_level, root_id FROM src_customers LEFT JOIN levels USING (db_name, id)
