-- uses: described_calls
SELECT call_id, dest_group, talkgroup
FROM described_calls
