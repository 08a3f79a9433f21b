-- uses: first_deliveries
SELECT
    call_time, source_peer, source_radio, dest_group, fetched_at, cbridge, pos,
    duration, site, rssi, loss_rate, n_deliveries, n_bridges
FROM first_deliveries
