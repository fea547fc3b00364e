-- uses: convert_with_overrides
WITH fates AS (
    SELECT payment_id, unnest(['attempt_no', 'amount', 'legacy_code', 'booked_at']) AS column_name,
           unnest([s.attempt_no IS NULL, s.amount IS NULL, s.legacy_code IS NULL, s.booked_at IS NULL]) AS was_null,
           unnest([c.attempt_no = s.attempt_no,
               if(c.amount IS NULL, NULL, NOT regexp_matches(s.amount, '\.\d\d0*[1-9]')),
                   c.legacy_code::VARCHAR = s.legacy_code, c.booked_at = s.booked_at]) AS is_same
    FROM src_payments s JOIN convert_with_overrides c USING (payment_id)
)
SELECT column_name, count(*) FILTER (was_null) AS null_values,
       count(*) FILTER (NOT was_null AND is_same IS NULL) AS lost_values,
       count(*) FILTER (NOT is_same) AS changed_values,
       count(*) FILTER (is_same) AS kept_values,
       min(payment_id) FILTER (NOT was_null AND is_same IS NULL) AS first_lost_id
FROM fates GROUP BY ALL
