-- uses: new_calls
SELECT call_time, source_peer, source_radio, dest_group, peer_id, radio_id, talkgroup
FROM new_calls
