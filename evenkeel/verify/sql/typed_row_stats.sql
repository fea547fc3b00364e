-- uses: payment_pairs
SELECT count(*) FILTER (kind <> 'extraneous_row') AS num_verified,
       count(*) FILTER (kind = 'matching_row' AND NOT has_conflict) AS num_success,
       count(*) FILTER (kind = 'mismatching_row') AS num_mismatch,
       count(*) FILTER (kind = 'missing_row') AS num_missing,
       count(*) FILTER (kind = 'extraneous_row') AS num_extraneous,
       count(*) FILTER (kind = 'matching_row' AND has_conflict) AS num_conditional_success,
       least(count(*) FILTER (has_conflict), 1) AS num_column_mismatch,
       min(payment_id) FILTER (has_conflict) AS conflict_sample_id
FROM payment_pairs
