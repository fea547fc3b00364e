-- uses: log_records
SELECT db_name, table_label, array_to_string(primary_key, ',') AS key_text, count(DISTINCT run_id) AS runs,
       min(logged_at) AS first_seen_at, max(logged_at) AS last_seen_at, list_sort(list(DISTINCT message)) AS messages
FROM log_records
WHERE type = 'data' AND table_label IS NOT NULL AND message IS NOT NULL AND logged_at IS NOT NULL
    AND primary_key IS NOT NULL
GROUP BY ALL HAVING runs > 1
