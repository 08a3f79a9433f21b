-- uses: new_calls
SELECT call_id, call_time, source_peer, source_radio, dest_group
FROM new_calls
