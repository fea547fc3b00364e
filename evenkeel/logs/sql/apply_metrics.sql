-- uses: log_records
SELECT db_name, table_label, stage, count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'error') AS failures,
       coalesce(sum(duration_us) FILTER (outcome = 'success'), 0)::BIGINT AS total_duration_us,
       last(duration_us ORDER BY logged_at, run_id, line_no) FILTER (outcome = 'success') AS last_duration_us,
       max(logged_at) FILTER (outcome = 'success') AS last_success_at,
       max(logged_at) FILTER (outcome = 'error') AS last_error_at,
       last(outcome ORDER BY logged_at, run_id, line_no) AS last_outcome
FROM log_records
WHERE type = 'apply' AND outcome IN ('success', 'error') AND logged_at IS NOT NULL AND table_label IS NOT NULL
  AND stage IS NOT NULL
GROUP BY ALL
