WITH attempts AS (SELECT *, coalesce(reply_status BETWEEN 200 AND 299, false) AS succeeded FROM feed_requests)
SELECT min(request_seq) AS first_seq, url_path, max(request_seq) AS last_seq, count(*) AS attempts,
       string_agg(coalesce(reply_status::VARCHAR, 'none'), ',' ORDER BY request_seq) AS statuses,
       count(*) FILTER (succeeded) AS successes,
       coalesce(min(request_seq) FILTER (NOT succeeded) < max(request_seq) FILTER (succeeded), false) AS recovered
FROM attempts GROUP BY url_path, body
