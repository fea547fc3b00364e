-- uses: published_rows
SELECT db_name, key_text::BIGINT AS id, cells['email'] AS email, cells['region'] AS region, cells['status'] AS status,
       cells['credit_cents']::BIGINT AS credit_cents, cells['referrer_id']::BIGINT AS referrer_id,
       make_timestamp(cells['created_at']::BIGINT) AS created_at, cells['email_length']::BIGINT AS email_length
FROM published_rows WHERE table_label = 'public.customers'
