-- uses: first_deliveries
SELECT
    call_time, duration, source_peer, peer_id, source_radio, radio_id,
    dest_group, talkgroup, site, rssi, loss_rate, cbridge
FROM first_deliveries
