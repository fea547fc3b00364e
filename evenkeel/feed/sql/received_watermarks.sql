-- uses: standing_watermarks, feed_clocks
WITH advancing AS (
    SELECT request_seq,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY mapping_id ORDER BY request_seq) AS gap
    FROM standing_watermarks WHERE watermark > coalesce(standing, -1)
)
SELECT mapping_id, count(*) FILTER (kind = 'resolved') AS messages, count(a.request_seq) AS advances,
       max(gap) AS longest_gap_us, received::VARCHAR AS received_watermark
FROM feed_clocks LEFT JOIN standing_watermarks USING (mapping_id) LEFT JOIN advancing a USING (request_seq)
GROUP BY ALL
