SELECT
    peer_id,
    last(source_peer ORDER BY call_time, call_id) AS source_peer,
    max(call_time) AS last_heard,
    count(*) AS n_calls,
    count(DISTINCT radio_id) FILTER (radio_id > 0) AS n_radios,
    count(*) FILTER (isfinite(rssi)) AS n_rssi,
    (list(rssi ORDER BY rssi) FILTER (isfinite(rssi)))[(n_rssi + 9) // 10] AS rssi_p10,
    (list(rssi ORDER BY rssi) FILTER (isfinite(rssi)))[(n_rssi + 1) // 2] AS rssi_median,
    avg(loss_rate) FILTER (isfinite(loss_rate)) AS mean_loss,
    avg(CAST(loss_rate >= 1 AS INTEGER)) FILTER (isfinite(loss_rate)) AS lossy_share
FROM calls
WHERE peer_id > 0
GROUP BY peer_id
