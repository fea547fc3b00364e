-- uses: parsed_requests, rejected_requests, accepted_events
WITH windows AS (
    SELECT mapping_id, epoch_us(received_at) // 300000000 * 300000000 AS start_us,
           count(DISTINCT request_seq) AS requests,
           count(stage) AS rejected, count(*) FILTER (op = 'U') AS upserts, count(*) FILTER (op = 'D') AS deletes,
           max(watermark) AS watermark
    FROM parsed_requests
    LEFT JOIN rejected_requests USING (request_seq)
    LEFT JOIN (SELECT request_seq, op FROM accepted_events) USING (request_seq)
    WHERE mapping_id IS NOT NULL
    GROUP BY ALL
), lags AS (
    SELECT *, floor((start_us + 300000000) * 1000 - watermark)::HUGEINT AS lag_ns FROM windows
)
SELECT mapping_id, make_timestamp(start_us) AS window_start, requests, rejected, upserts, deletes,
       ((lag_ns - if(lag_ns < 0, 999999, 0)) // 1000000)::BIGINT AS lag_ms
FROM lags
