-- uses: payment_pairs
SELECT payment_id, kind, mismatching_columns FROM payment_pairs WHERE kind <> 'matching_row'
