WITH split AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark) t(is_item, id, text)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM split WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS first_word,
           unnest(list_transform(range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' '))) AS wording
    FROM split JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.first_word, d.first_word + d.n)) AS word_no
    FROM windows d JOIN windows b USING (wording)
    WHERE NOT d.is_item AND b.is_item
), totals AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
