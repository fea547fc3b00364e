-- The successful writes that cost models are fitted to.
-- uses: log_records
SELECT table_label, stage, num_rows, duration_us FROM log_records
WHERE type = 'apply' AND outcome = 'success' AND table_label IS NOT NULL AND stage IS NOT NULL
  AND num_rows IS NOT NULL AND duration_us IS NOT NULL
