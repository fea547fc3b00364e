-- uses: accepted_events, shop_rows
WITH tries AS (
    SELECT try_no::INT AS try_no,
           if(try_no < 5, epoch_us(TIMESTAMP '2026-05-11 05:10' + to_minutes(10 * try_no)), 1::BIGINT << 62)
               AS cutoff_us
    FROM range(6) numbers(try_no)
), states AS (
    SELECT try_no, db_name, key_text, if(op = 'U', cells, NULL) AS cells
    FROM accepted_events JOIN tries ON epoch_us(received_at) < cutoff_us
    WHERE table_label = 'public.orders' AND key_text IS NOT NULL
    QUALIFY arrival = max(arrival) OVER (PARTITION BY try_no, db_name, key_text)
), checks AS (
    SELECT try_no, db_name, key_text::BIGINT AS id,
           CASE WHEN s.cells IS NULL THEN if(d.cells IS NULL, 'vanished', 'extraneous_row')
                WHEN d.cells IS NULL THEN 'missing_row'
                ELSE if(s.cells IS DISTINCT FROM d.cells, 'mismatching_row', 'matched') END AS kind
    FROM (FROM shop_rows, tries WHERE side = 'source' AND table_label = 'public.orders') s
    FULL JOIN states d USING (try_no, db_name, key_text)
)
SELECT db_name, id, first.kind AS first_kind, arg_min(later.kind, later.try_no) AS outcome, min(later.try_no) AS tries
FROM checks AS first JOIN checks AS later USING (db_name, id)
WHERE first.try_no = 0 AND first.kind LIKE '%row' AND (later.try_no = 5 OR later.kind NOT LIKE '%row')
GROUP BY ALL
