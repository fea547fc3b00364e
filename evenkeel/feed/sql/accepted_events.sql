-- uses: sound_events, rejected_requests
SELECT * FROM sound_events ANTI JOIN rejected_requests USING (request_seq)
