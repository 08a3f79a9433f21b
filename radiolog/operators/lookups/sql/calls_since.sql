-- uses: described_calls
SELECT call_time, duration, source_peer, talkgroup, radio_id
FROM described_calls
WHERE call_time > TIMESTAMPTZ '2023-12-23 00:00:00+00'
