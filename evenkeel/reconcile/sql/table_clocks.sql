-- Each listed table's stored progress beside its mapping's clock values.
-- uses: bootstrap_tracking, feed_clocks
SELECT mapping_id, table_label, received, reconciled, last_error,
       TRY_CAST(regexp_extract(last_success_watermark, '^\s*(\d{1,19}(\.\d{1,10})?)\s*$', 1) AS DECIMAL(29, 10))
           AS succeeded,
       coalesce(succeeded = reconciled, false) AND last_error IS NULL AS is_clean
FROM bootstrap_tracking JOIN feed_clocks USING (mapping_id)
