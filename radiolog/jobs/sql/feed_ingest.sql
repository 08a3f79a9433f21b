-- uses: described_calls, new_calls
SELECT
    call_id, call_time, duration, source_peer, peer_id, source_radio, radio_id,
    dest_group, talkgroup, site, rssi, loss_rate, cbridge
FROM (FROM described_calls UNION ALL BY NAME FROM new_calls)
