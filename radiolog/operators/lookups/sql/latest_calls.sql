-- uses: described_calls, current_users
SELECT
    CAST(row_number() OVER newest_first AS INTEGER) AS call_no,
    call_id, call_time, duration, source_peer, talkgroup, radio_id, callsign, name
FROM described_calls
LEFT JOIN current_users USING (radio_id)
WINDOW newest_first AS (ORDER BY call_time DESC, source_peer, source_radio, dest_group)
QUALIFY call_no <= 100
